WITH r AS (
    SELECT row_id, price AS p, CASE WHEN 2025 - coalesce(year_built, 2000) > 30 THEN 2.5 ELSE 1.5 END AS pct
    FROM listings WHERE isfinite(price)
)
SELECT row_id, round_even(p * pct / 100, 2) AS annual, round_even(p * pct / 100 / 12, 2) AS monthly, pct::DOUBLE AS pct FROM r
