WITH g AS (
    SELECT dataset_id, count(*) AS c,
           any_value((listing_ref IS NULL)::INT + (price IS NULL OR isnan(price))::INT + (area IS NULL OR isnan(area))::INT
             + (rooms IS NULL)::INT + (baths IS NULL)::INT + (year_built IS NULL)::INT + (zone_id IS NULL)::INT
             + (district IS NULL)::INT + (category IS NULL)::INT + (listed_on IS NULL)::INT + (condition IS NULL)::INT
             + (garage IS NULL)::INT + (pool IS NULL)::INT + (description IS NULL)::INT) AS nulls
    FROM listings
    GROUP BY dataset_id, listing_ref, price, area, rooms, baths, year_built, zone_id, district, category,
             listed_on, condition, garage, pool, description
)
SELECT dataset_id, sum(c)::BIGINT AS rows_before, count(*) FILTER (WHERE nulls = 0)::BIGINT AS rows_after,
       (sum(c) - count(*) FILTER (WHERE nulls = 0))::BIGINT AS rows_removed,
       round_even((sum(c) - count(*) FILTER (WHERE nulls = 0)) * 100.0 / sum(c), 2) AS pct_removed,
       (sum(c) - count(*))::BIGINT AS duplicates_removed,
       coalesce(sum(nulls) FILTER (WHERE nulls > 0), 0)::BIGINT AS null_cells_removed
FROM g GROUP BY dataset_id
