WITH n AS (
    SELECT dataset_id, count(*) AS n_rows,
           count(*) - count(listing_ref) AS listing_ref, sum((price IS NULL OR isnan(price))::INT) AS price,
           sum((area IS NULL OR isnan(area))::INT) AS area, count(*) - count(rooms) AS rooms,
           count(*) - count(baths) AS baths, count(*) - count(year_built) AS year_built,
           count(*) - count(zone_id) AS zone_id, count(*) - count(district) AS district,
           count(*) - count(category) AS category, count(*) - count(listed_on) AS listed_on,
           count(*) - count(condition) AS condition, count(*) - count(garage) AS garage,
           count(*) - count(pool) AS pool, count(*) - count(description) AS description
    FROM listings GROUP BY dataset_id
)
SELECT dataset_id, "column", nulls::BIGINT AS nulls, (n_rows - nulls)::BIGINT AS filled
FROM n UNPIVOT (nulls FOR "column" IN (listing_ref, price, area, rooms, baths, year_built, zone_id, district,
                                      category, listed_on, condition, garage, pool, description))
