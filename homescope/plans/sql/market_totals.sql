SELECT dataset_id, count(*)::BIGINT AS n_rows, round_even(avg(price) FILTER (WHERE isfinite(price)), 2) AS mean_price
FROM listings GROUP BY dataset_id
