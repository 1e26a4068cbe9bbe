WITH b AS (
    SELECT row_id, price AS p, 2025 - coalesce(year_built, 2000) AS age, coalesce(zone_id, 3) AS zone
    FROM listings WHERE isfinite(price)
),
r AS (
    SELECT row_id, p,
           5.0 + CASE zone WHEN 1 THEN 1.0 WHEN 5 THEN -1.0 ELSE 0.0 END
               + CASE WHEN age > 30 THEN -0.5 ELSE 0.0 END AS rent,
           CASE WHEN age > 30 THEN 2.5 ELSE 1.5 END AS upkeep
    FROM b
),
y AS (SELECT row_id, p, p * rent / 100 AS ar, p * upkeep / 100 AS ex FROM r)
SELECT row_id, round_even(ar / 12, 2) AS monthly_rent, round_even(ar, 2) AS annual_rent,
       round_even(ex, 2) AS expenses, round_even(ar - ex, 2) AS net,
       round_even(CASE WHEN p <= 0 THEN 0.0 ELSE (ar - ex) * 100 / p END, 2) AS roi,
       round_even(CASE WHEN ar - ex <= 0 THEN 999.0 ELSE p / (ar - ex) END, 1) AS payback
FROM y
