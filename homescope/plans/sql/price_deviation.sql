WITH s AS (
    SELECT dataset_id, avg(price) FILTER (WHERE isfinite(price)) AS m,
           stddev_samp(price) FILTER (WHERE isfinite(price)) AS sd
    FROM listings GROUP BY dataset_id
)
SELECT l.row_id,
       CASE WHEN isfinite(l.price) AND s.sd IS NOT NULL AND s.sd <> 0 THEN (l.price - s.m) / s.sd ELSE 0.0 END AS z,
       CASE WHEN isfinite(l.price) AND s.sd IS NOT NULL AND s.sd <> 0
            THEN round_even((l.price - s.m) * 100.0 / CASE WHEN s.m = 0 THEN 1.0 ELSE s.m END, 1) ELSE 0.0 END AS pct
FROM listings l JOIN s USING (dataset_id)
