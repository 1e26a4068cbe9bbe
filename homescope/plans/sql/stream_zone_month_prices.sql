SELECT dataset_id, zone_id, CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*)::BIGINT AS n, count(*) FILTER (WHERE isfinite(price))::BIGINT AS n_priced,
       round_even(avg(price) FILTER (WHERE isfinite(price)), 2) AS mean_price
FROM listings GROUP BY ALL
