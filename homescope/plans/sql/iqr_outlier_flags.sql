WITH f AS (
    SELECT row_id, dataset_id, CASE WHEN isfinite(price) THEN price END AS p, CASE WHEN isfinite(area) THEN area END AS a FROM listings
),
q AS (
    SELECT dataset_id, quantile_cont(p, 0.25) AS p1, quantile_cont(p, 0.75) AS p3, quantile_cont(a, 0.25) AS a1, quantile_cont(a, 0.75) AS a3
    FROM f GROUP BY dataset_id
)
SELECT row_id, p < p1 - 1.5 * (p3 - p1) OR p > p3 + 1.5 * (p3 - p1) AS price_outlier,
       a < a1 - 1.5 * (a3 - a1) OR a > a3 + 1.5 * (a3 - a1) AS area_outlier
FROM f JOIN q USING (dataset_id)
