SELECT CAST(try_cast(created_at AS TIMESTAMP) AS DATE) AS day, status, count(*)::BIGINT AS n
FROM run_records WHERE try_cast(created_at AS TIMESTAMP) IS NOT NULL
GROUP BY ALL
