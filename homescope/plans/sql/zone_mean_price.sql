SELECT dataset_id, zone_id, count(*)::BIGINT AS n, round_even(avg(price), 2) AS mean_price
FROM listings WHERE zone_id IS NOT NULL AND isfinite(price)
GROUP BY dataset_id, zone_id
