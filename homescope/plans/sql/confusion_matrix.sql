WITH u AS (
    SELECT DISTINCT run_id, row_id, split, task, actual, predicted, score FROM run_predictions
    WHERE task = 'classification' AND split = 'test' AND predicted IS NOT NULL AND NOT isnan(predicted)
),
c AS (SELECT run_id, actual::BIGINT AS actual, predicted::BIGINT AS predicted, count(*) AS n FROM u GROUP BY ALL),
l AS (SELECT DISTINCT run_id, actual AS label FROM c UNION SELECT DISTINCT run_id, predicted FROM c)
SELECT a.run_id, a.label AS actual, p.label AS predicted, coalesce(c.n, 0)::BIGINT AS count
FROM l a JOIN l p ON a.run_id = p.run_id
LEFT JOIN c ON c.run_id = a.run_id AND c.actual = a.label AND c.predicted = p.label
