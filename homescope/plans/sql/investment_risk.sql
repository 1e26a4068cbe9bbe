WITH b AS (
    SELECT row_id, 2025 - coalesce(year_built, 2000) AS age, coalesce(zone_id, 3) AS zone FROM listings WHERE isfinite(price)
),
s AS (
    SELECT row_id,
           greatest(10, least(90, 50 + CASE zone WHEN 1 THEN -20 WHEN 5 THEN 20 ELSE 0 END
                                     + CASE WHEN age < 10 THEN -10 WHEN age > 30 THEN 10 ELSE 0 END)) AS risk,
           CASE zone WHEN 1 THEN [{'factor': 'location', 'impact': 'positive'}]
                     WHEN 5 THEN [{'factor': 'location', 'impact': 'negative'}] ELSE [] END
           || CASE WHEN age < 10 THEN [{'factor': 'age', 'impact': 'positive'}]
                   WHEN age > 30 THEN [{'factor': 'age', 'impact': 'negative'}] ELSE [] END AS found
    FROM b
)
SELECT row_id, risk::INT AS risk, CASE WHEN risk <= 33 THEN 'low' WHEN risk <= 66 THEN 'medium' ELSE 'high' END AS level,
       CASE WHEN len(found) = 0 THEN [{'factor': 'market', 'impact': 'neutral'}] ELSE found END AS factors
FROM s
