WITH u AS (
    SELECT DISTINCT run_id, row_id, split, task, actual, predicted, score FROM run_predictions
    WHERE task = 'regression' AND split = 'test' AND predicted IS NOT NULL AND NOT isnan(predicted)
)
SELECT run_id, row_id, actual, predicted, actual - predicted AS residual,
       least(min(actual) OVER w, min(predicted) OVER w) AS line_min,
       greatest(max(actual) OVER w, max(predicted) OVER w) AS line_max
FROM u WINDOW w AS (PARTITION BY run_id)
