WITH r AS (
    SELECT run_id, name, status,
           try_cast(CASE WHEN regexp_matches(created_at, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN created_at ELSE created_at || 'Z' END AS TIMESTAMPTZ) AS created_at
    FROM run_records
),
l AS (SELECT 'all' AS list, * FROM r UNION ALL SELECT 'completed', * FROM r WHERE status = 'completed')
SELECT list, row_number() OVER (PARTITION BY list ORDER BY created_at DESC NULLS LAST, run_id)::INT AS rank, run_id, name, status, created_at
FROM l QUALIFY rank <= 5
