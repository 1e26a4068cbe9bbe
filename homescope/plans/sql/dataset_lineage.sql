WITH RECURSIVE walk(start, cur, depth, path) AS (
    SELECT dataset_id, dataset_id, 0, [dataset_id] FROM datasets
    UNION ALL
    SELECT w.start, d.parent_id, w.depth + 1, list_append(w.path, d.parent_id)
    FROM walk w JOIN datasets d ON d.dataset_id = w.cur
    WHERE d.parent_id IS NOT NULL AND d.parent_id IN (SELECT dataset_id FROM datasets)
      AND NOT list_contains(w.path, d.parent_id)
),
last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start),
fin AS (
    SELECT l.start, l.cur, l.depth, d.parent_id,
           d.parent_id IS NOT NULL AND d.parent_id IN (SELECT dataset_id FROM datasets) AS loops,
           d.parent_id IS NOT NULL AND d.parent_id NOT IN (SELECT dataset_id FROM datasets) AS dangling
    FROM last l JOIN datasets d ON d.dataset_id = l.cur
)
SELECT start AS dataset_id,
       CASE WHEN loops THEN NULL ELSE cur END AS root_id,
       CASE WHEN loops THEN NULL ELSE depth END::INT AS depth,
       loops OR dangling AS broken
FROM fin
