WITH f AS (
    SELECT row_id, dataset_id,
           CASE WHEN isfinite(price) THEN price END AS price, CASE WHEN isfinite(area) THEN area END AS area,
           rooms::DOUBLE AS rooms, baths::DOUBLE AS baths, year_built::DOUBLE AS year_built
    FROM listings
),
s AS (
    SELECT dataset_id, min(price) AS p0, max(price) AS p1, min(area) AS a0, max(area) AS a1,
           min(rooms) AS r0, max(rooms) AS r1, min(baths) AS b0, max(baths) AS b1,
           min(year_built) AS y0, max(year_built) AS y1
    FROM f GROUP BY dataset_id
)
SELECT row_id,
       CASE WHEN p0 = p1 AND price IS NOT NULL THEN 0.5 ELSE (price - p0) / (p1 - p0) END AS price,
       CASE WHEN a0 = a1 AND area IS NOT NULL THEN 0.5 ELSE (area - a0) / (a1 - a0) END AS area,
       CASE WHEN r0 = r1 AND rooms IS NOT NULL THEN 0.5 ELSE (rooms - r0) / (r1 - r0) END AS rooms,
       CASE WHEN b0 = b1 AND baths IS NOT NULL THEN 0.5 ELSE (baths - b0) / (b1 - b0) END AS baths,
       CASE WHEN y0 = y1 AND year_built IS NOT NULL THEN 0.5 ELSE (year_built - y0) / (y1 - y0) END AS year_built
FROM f JOIN s USING (dataset_id)
