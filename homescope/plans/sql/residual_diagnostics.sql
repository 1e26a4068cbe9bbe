WITH u AS (
    SELECT DISTINCT run_id, row_id, split, task, actual, predicted, score FROM run_predictions
    WHERE task = 'regression' AND split = 'test' AND predicted IS NOT NULL AND NOT isnan(predicted)
),
r AS (SELECT run_id, actual, actual - predicted AS e FROM u),
s AS (SELECT run_id, count(*) AS n, avg(e * e) AS mse, var_pop(actual) AS v, avg(e) AS m, stddev_samp(e) AS sd
      FROM r GROUP BY run_id HAVING count(*) >= 2)
SELECT s.run_id, s.n::BIGINT AS n, s.mse, sqrt(s.mse) AS rmse,
       CASE WHEN s.v > 0 THEN 1 - s.mse / s.v END AS r2, s.m AS mean_residual, s.sd AS std_residual,
       (SELECT count(*) FROM r WHERE r.run_id = s.run_id AND s.sd > 0 AND abs((r.e - s.m) / s.sd) > 3)::BIGINT AS n_outliers
FROM s
