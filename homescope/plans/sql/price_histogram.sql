WITH v AS (SELECT dataset_id, price AS p FROM listings WHERE isfinite(price)),
s0 AS (SELECT dataset_id, min(p) AS lo0, max(p) AS hi0 FROM v GROUP BY dataset_id),
s AS (
    SELECT dataset_id,
           CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
           CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
    FROM s0
),
grid AS (
    SELECT dataset_id, b, lo + b * (hi - lo) / 10 AS lower, lo + (b + 1) * (hi - lo) / 10 AS upper, hi
    FROM s, range(10) t(b)
)
SELECT g.dataset_id, g.b::INT AS bin, g.lower, g.upper,
       printf('%.0f', round_even(g.lower, 0)) || '-' || printf('%.0f', round_even(g.upper, 0)) AS label,
       (SELECT count(*) FROM v WHERE v.dataset_id = g.dataset_id
            AND v.p >= g.lower AND (v.p < g.upper OR (g.b = 9 AND v.p = g.hi)))::BIGINT AS count
FROM grid g
