WITH u AS (
    SELECT DISTINCT run_id, row_id, split, task, actual, predicted, score FROM run_predictions
    WHERE task = 'regression' AND predicted IS NOT NULL AND NOT isnan(predicted)
),
a AS (
    SELECT run_id,
           count(*) FILTER (WHERE split = 'train') AS n_train,
           count(*) FILTER (WHERE split = 'test') AS n_test,
           avg((actual - predicted) ^ 2) FILTER (WHERE split = 'train') AS train_mse,
           avg((actual - predicted) ^ 2) FILTER (WHERE split = 'test') AS test_mse,
           var_pop(actual) FILTER (WHERE split = 'test') AS v
    FROM u GROUP BY run_id
)
SELECT run_id, n_train::BIGINT AS n_train, n_test::BIGINT AS n_test, train_mse, test_mse,
       CASE WHEN n_test > 0 AND v > 0 THEN 1 - test_mse / v END AS test_r2
FROM a
