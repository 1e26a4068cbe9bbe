WITH p AS (SELECT * FROM listings WHERE isfinite(price) AND zone_id IS NOT NULL),
f AS (
    SELECT dataset_id, zone_id, 0 AS o, 'area' AS feature, price, CASE WHEN isfinite(area) THEN area END AS v FROM p
    UNION ALL SELECT dataset_id, zone_id, 1, 'rooms', price, rooms FROM p
    UNION ALL SELECT dataset_id, zone_id, 2, 'baths', price, baths FROM p
    UNION ALL SELECT dataset_id, zone_id, 3, 'year_built', price, year_built FROM p
    UNION ALL SELECT dataset_id, zone_id, 4, 'condition', price, condition FROM p
),
c AS (
    SELECT dataset_id, zone_id, o, feature, count(*) AS n, avg(price) AS mean_price,
           CASE WHEN count(v) > 1 AND var_pop(v) > 0 AND var_pop(price) FILTER (WHERE v IS NOT NULL) > 0 THEN round(abs(corr(price, v)), 12) ELSE 0 END AS r
    FROM f GROUP BY ALL
)
SELECT dataset_id, zone_id, feature, n::BIGINT AS n, round_even(mean_price, 2) AS mean_price,
       row_number() OVER (PARTITION BY dataset_id, zone_id ORDER BY r DESC, o)::INT AS rank,
       round_even(coalesce(100 * r / nullif(sum(r) OVER (PARTITION BY dataset_id, zone_id), 0), 0), 1) AS pct
FROM c
