SELECT (SELECT count(*) FROM datasets)::BIGINT AS n_datasets,
       count(*)::BIGINT AS n_runs,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('completed', 'completed_no_artifacts', 'error'))::BIGINT AS active_runs,
       max(try_cast(created_at AS TIMESTAMP)) AT TIME ZONE 'UTC' AS latest_run_at
FROM run_records
