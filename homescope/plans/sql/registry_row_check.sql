WITH c AS (SELECT dataset_id, count(*) AS n FROM listings GROUP BY dataset_id),
ids AS (SELECT dataset_id FROM datasets UNION SELECT dataset_id FROM c)
SELECT i.dataset_id, d.dataset_id IS NOT NULL AS registered, d.n_rows::BIGINT AS declared_rows,
       coalesce(c.n, 0)::BIGINT AS actual_rows,
       CASE WHEN d.dataset_id IS NOT NULL THEN d.n_rows = coalesce(c.n, 0) END AS matches,
       CASE WHEN d.dataset_id IS NOT NULL THEN d.parent_id IS NOT NULL AND d.parent_id NOT IN (SELECT dataset_id FROM datasets) END AS parent_missing
FROM ids i LEFT JOIN datasets d ON d.dataset_id = i.dataset_id LEFT JOIN c ON c.dataset_id = i.dataset_id
