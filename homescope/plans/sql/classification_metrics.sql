WITH u AS (
    SELECT DISTINCT run_id, row_id, split, task, actual, predicted, score FROM run_predictions
    WHERE task = 'classification' AND predicted IS NOT NULL AND NOT isnan(predicted)
),
a AS (SELECT run_id, split, actual AS label, count(*) AS n, count(*) FILTER (WHERE predicted = actual) AS hits FROM u GROUP BY ALL),
p AS (SELECT run_id, split, predicted AS label, count(*) AS n FROM u GROUP BY ALL),
s AS (
    SELECT run_id, split, a.n, hits, coalesce(hits / p.n, 0.0) AS prec, hits / a.n AS rec
    FROM a LEFT JOIN p USING (run_id, split, label)
),
w AS (
    SELECT run_id, split, sum(n) AS n, sum(hits) / sum(n) AS accuracy, sum(prec * n) / sum(n) AS precision, sum(rec * n) / sum(n) AS recall,
           sum(CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END * n) / sum(n) AS f1
    FROM s GROUP BY run_id, split
)
SELECT t.run_id, t.n::BIGINT AS n_test, t.accuracy, t.precision, t.recall, t.f1, r.precision AS train_precision
FROM w t LEFT JOIN w r ON r.run_id = t.run_id AND r.split = 'train' WHERE t.split = 'test'
