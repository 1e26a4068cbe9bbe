SELECT p.run_id, count(*)::BIGINT AS n_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM run_predictions q WHERE q.run_id = p.run_id)))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE p.predicted IS NULL OR isnan(p.predicted))::BIGINT AS bad_predicted,
       p.run_id NOT IN (SELECT run_id FROM run_records) AS unknown_run,
       count(*) FILTER (WHERE p.row_id NOT IN (SELECT row_id FROM listings))::BIGINT AS unknown_rows,
       count(DISTINCT p.row_id) FILTER (WHERE p.split = 'test')::BIGINT AS n_test
FROM run_predictions p GROUP BY p.run_id
