WITH c AS (
    SELECT dataset_id, 'price' AS "column", CASE WHEN isfinite(price) THEN price END AS v FROM listings
    UNION ALL SELECT dataset_id, 'area', CASE WHEN isfinite(area) THEN area END FROM listings
    UNION ALL SELECT dataset_id, 'rooms', rooms::DOUBLE FROM listings
    UNION ALL SELECT dataset_id, 'baths', baths::DOUBLE FROM listings
    UNION ALL SELECT dataset_id, 'year_built', year_built::DOUBLE FROM listings
    UNION ALL SELECT dataset_id, 'zone_id', zone_id::DOUBLE FROM listings
    UNION ALL SELECT dataset_id, 'condition', condition::DOUBLE FROM listings
)
SELECT dataset_id, "column", count(v)::BIGINT AS n_values, count(DISTINCT v)::BIGINT AS n_distinct,
       stddev_samp(v) AS std,
       coalesce(count(DISTINCT v) >= 2 AND stddev_samp(v) > 1e-9, false) AS usable
FROM c GROUP BY dataset_id, "column"
