WITH d AS (
    SELECT dataset_id, count(DISTINCT rooms) AS rooms, count(DISTINCT baths) AS baths, count(DISTINCT year_built) AS year_built,
           count(DISTINCT zone_id) AS zone_id, count(DISTINCT condition) AS condition, count(DISTINCT category) AS category,
           count(DISTINCT garage) AS garage, count(DISTINCT pool) AS pool
    FROM listings GROUP BY dataset_id
),
u AS (
    UNPIVOT d ON rooms, baths, year_built, zone_id, condition, category, garage, pool INTO NAME target VALUE n
)
SELECT dataset_id, target, CASE WHEN n <= 30 OR target IN ('category', 'garage', 'pool') THEN 'classification' ELSE 'regression' END AS task,
       CASE WHEN n <= 30 OR target IN ('category', 'garage', 'pool') THEN n END::BIGINT AS n_classes
FROM u
UNION ALL
SELECT dataset_id, target, 'regression', NULL FROM d, (VALUES ('price'), ('area')) t(target)
