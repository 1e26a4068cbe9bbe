WITH b AS (
    SELECT row_id, price AS p, 2025 - coalesce(year_built, 2000) AS age, coalesce(zone_id, 3) AS zone
    FROM listings WHERE isfinite(price)
),
g AS (
    SELECT row_id, p, 3.0 + CASE zone WHEN 1 THEN 1.5 WHEN 5 THEN -1.0 ELSE 0.0 END
                          + CASE WHEN age < 5 THEN 0.5 WHEN age > 30 THEN -0.5 ELSE 0.0 END AS growth
    FROM b
),
v AS (SELECT row_id, n AS years, p, p * (1 + growth / 100) ^ n AS value FROM g, (VALUES (1), (3), (5), (10)) t(n))
SELECT row_id, years::INT AS years, round_even(value, 2) AS value, round_even(value - p, 2) AS gain FROM v
