WITH u AS (
    SELECT DISTINCT run_id, row_id, split, task, actual, predicted, score FROM run_predictions
    WHERE split = 'test' AND score IS NOT NULL
),
pos AS (SELECT run_id, score FROM u WHERE actual = 1),
neg AS (SELECT run_id, score FROM u WHERE actual IS DISTINCT FROM 1),
t AS (SELECT run_id, (SELECT count(*) FROM pos WHERE pos.run_id = r.run_id) AS p,
             (SELECT count(*) FROM neg WHERE neg.run_id = r.run_id) AS n
      FROM (SELECT DISTINCT run_id FROM u) r)
SELECT t.run_id,
       (SELECT sum(CASE WHEN pos.score > neg.score THEN 1.0 WHEN pos.score = neg.score THEN 0.5 ELSE 0.0 END)
        FROM pos JOIN neg ON pos.run_id = neg.run_id WHERE pos.run_id = t.run_id) / (t.p * t.n) AS auc,
       t.p::BIGINT AS n_pos, t.n::BIGINT AS n_neg
FROM t WHERE t.p > 0 AND t.n > 0
