WITH v AS (SELECT dataset_id, zone_id, CASE WHEN isfinite(price) THEN price END AS p FROM listings),
t AS (
    SELECT dataset_id, quantile_cont(p, 0.33) AS c1, quantile_cont(p, 0.66) AS c2
    FROM v GROUP BY dataset_id HAVING count(p) >= 3
)
SELECT v.dataset_id, 'zone ' || v.zone_id::VARCHAR AS source,
       CASE WHEN v.p <= t.c1 THEN 'budget' WHEN v.p <= t.c2 THEN 'mid' ELSE 'luxury' END AS target,
       count(*)::BIGINT AS value
FROM v JOIN t USING (dataset_id)
WHERE v.p IS NOT NULL AND v.zone_id IS NOT NULL
GROUP BY ALL
