WITH f AS (
    SELECT row_id, dataset_id, CASE WHEN isfinite(area) THEN area END AS area, rooms::DOUBLE AS rooms,
           baths::DOUBLE AS baths, year_built::DOUBLE AS year_built, zone_id::DOUBLE AS zone_id
    FROM listings
),
s AS (
    SELECT dataset_id, avg(area) AS am, stddev_pop(area) AS asd, avg(rooms) AS rm, stddev_pop(rooms) AS rsd,
           avg(baths) AS bm, stddev_pop(baths) AS bsd, avg(year_built) AS ym, stddev_pop(year_built) AS ysd,
           avg(zone_id) AS zm, stddev_pop(zone_id) AS zsd
    FROM f GROUP BY dataset_id
)
SELECT row_id,
       CASE WHEN asd = 0 THEN area - am ELSE (area - am) / asd END AS area,
       CASE WHEN rsd = 0 THEN rooms - rm ELSE (rooms - rm) / rsd END AS rooms,
       CASE WHEN bsd = 0 THEN baths - bm ELSE (baths - bm) / bsd END AS baths,
       CASE WHEN ysd = 0 THEN year_built - ym ELSE (year_built - ym) / ysd END AS year_built,
       CASE WHEN zsd = 0 THEN zone_id - zm ELSE (zone_id - zm) / zsd END AS zone_id
FROM f JOIN s USING (dataset_id)
