WITH v AS (
    SELECT dataset_id,
           CASE WHEN isfinite(price) THEN price END AS p,
           CASE WHEN isfinite(area) THEN area END AS a
    FROM listings
),
totals AS (
    SELECT dataset_id, count(*) AS n_all, count(p) AS nv,
           quantile_cont(p, 0.33) AS c1, quantile_cont(p, 0.66) AS c2
    FROM v GROUP BY dataset_id
),
seg AS (
    SELECT v.dataset_id, v.p, v.a, t.n_all,
           CASE WHEN v.p <= t.c1 THEN 'budget' WHEN v.p <= t.c2 THEN 'mid' ELSE 'luxury' END AS segment
    FROM v JOIN totals t USING (dataset_id)
    WHERE t.nv >= 3 AND v.p IS NOT NULL
)
SELECT dataset_id, segment, count(*)::BIGINT AS n,
       round_even(count(*) * 100.0 / any_value(n_all), 1) AS pct,
       round_even(avg(p), 2) AS mean_price,
       round_even(min(p), 2) AS min_price,
       round_even(max(p), 2) AS max_price,
       coalesce(round_even(avg(a), 2), 0.0) AS mean_area
FROM seg GROUP BY dataset_id, segment
