WITH u AS (
    SELECT DISTINCT run_id, row_id, split, task, actual, predicted, score FROM run_predictions
    WHERE task = 'regression' AND split = 'test' AND predicted IS NOT NULL AND NOT isnan(predicted)
),
r AS (SELECT run_id, row_id, actual, predicted, actual - predicted AS e FROM u),
s AS (SELECT run_id, avg(e) AS m, stddev_samp(e) AS sd FROM r GROUP BY run_id HAVING count(*) >= 2)
SELECT run_id, row_id, e AS residual, (e - m) / sd AS standardized, actual, predicted
FROM r JOIN s USING (run_id) WHERE sd > 0 AND abs((e - m) / sd) > 3
