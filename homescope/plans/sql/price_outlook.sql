WITH b AS (
    SELECT row_id, 2025 - coalesce(year_built, 2000) AS age, coalesce(zone_id, 3) AS zone
    FROM listings WHERE isfinite(price)
)
SELECT row_id,
       CASE WHEN zone = 1 THEN 'up' WHEN zone = 5 AND age > 20 THEN 'down' ELSE 'stable' END AS trend,
       greatest(10, 80 - age)::BIGINT AS life,
       90.0 AS confidence
FROM b
