WITH b AS (
    SELECT row_id, 2025 - coalesce(year_built, 2000) AS age, coalesce(zone_id, 3) AS zone
    FROM listings WHERE isfinite(price)
)
SELECT row_id, age::BIGINT AS age,
       3.0 + CASE zone WHEN 1 THEN 1.5 WHEN 5 THEN -1.0 ELSE 0.0 END
           + CASE WHEN age < 5 THEN 0.5 WHEN age > 30 THEN -0.5 ELSE 0.0 END AS growth_pct,
       5.0 + CASE zone WHEN 1 THEN 1.0 WHEN 5 THEN -1.0 ELSE 0.0 END
           + CASE WHEN age > 30 THEN -0.5 ELSE 0.0 END AS rent_pct,
       CASE WHEN age > 30 THEN 2.5 ELSE 1.5 END AS upkeep_pct
FROM b
