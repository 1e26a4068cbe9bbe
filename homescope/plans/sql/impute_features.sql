WITH f AS (
    SELECT row_id, dataset_id, CASE WHEN isfinite(area) THEN area END AS area, rooms::DOUBLE AS rooms, baths::DOUBLE AS baths,
           year_built::DOUBLE AS year_built, zone_id::DOUBLE AS zone_id, condition::DOUBLE AS condition, category
    FROM listings
),
m AS (
    SELECT dataset_id, coalesce(avg(area), 0) AS a, coalesce(avg(rooms), 0) AS r, coalesce(avg(baths), 0) AS b,
           coalesce(avg(year_built), 0) AS y, coalesce(avg(zone_id), 0) AS z, coalesce(avg(condition), 0) AS c
    FROM f GROUP BY dataset_id
),
k AS (
    SELECT dataset_id, category AS most FROM (SELECT dataset_id, category, count(*) AS n FROM f WHERE category IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY n DESC, category) = 1
)
SELECT row_id, coalesce(area, a) AS area, coalesce(rooms, r) AS rooms, coalesce(baths, b) AS baths,
       coalesce(year_built, y) AS year_built, coalesce(zone_id, z) AS zone_id, coalesce(condition, c) AS condition,
       coalesce(category, most) AS category
FROM f JOIN m USING (dataset_id) LEFT JOIN k USING (dataset_id)
