WITH f AS (
    SELECT row_id, dataset_id, price, area, zone_id, year_built,
           CASE WHEN isfinite(price) THEN price END AS p, year_built::DOUBLE AS y, zone_id::DOUBLE AS z
    FROM listings
),
s AS (
    SELECT dataset_id, avg(p) AS pm, stddev_samp(p) AS ps, min(p) AS p0, max(p) AS p1,
           min(y) AS y0, max(y) AS y1, min(z) AS z0, max(z) AS z1
    FROM f GROUP BY dataset_id
),
c AS (
    SELECT f.*,
           CASE WHEN p IS NOT NULL AND p0 < p1 THEN (2 - greatest(-2.0, least(2.0, (p - pm) / ps))) / 4 * 100 ELSE 50 END AS pc,
           CASE WHEN y IS NOT NULL AND y0 < y1 THEN (y - y0) / (y1 - y0) * 100 ELSE 50 END AS yc,
           CASE WHEN z IS NOT NULL AND z0 < z1 THEN (1 - (z - z0) / (z1 - z0)) * 100 ELSE 50 END AS zc
    FROM f JOIN s USING (dataset_id)
),
r AS (SELECT c.*, round_even(0.5 * pc + 0.3 * yc + 0.2 * zc, 0)::INT AS score FROM c)
SELECT row_id, score,
       CASE WHEN score >= 80 THEN 'excellent' WHEN score >= 65 THEN 'very_good' WHEN score >= 50 THEN 'good'
            WHEN score >= 35 THEN 'fair' ELSE 'low' END AS grade,
       coalesce(p, 0.0) AS price, coalesce(CASE WHEN isfinite(area) THEN area END, 0.0) AS area,
       coalesce(zone_id, 0)::BIGINT AS zone_id, coalesce(year_built, 0)::BIGINT AS year_built
FROM r
