WITH lv AS (
    SELECT category AS level, (row_number() OVER (ORDER BY category) - 1)::INT AS code
    FROM (SELECT DISTINCT category FROM listings WHERE category IS NOT NULL)
)
SELECT l.row_id, l.category, lv.code FROM listings l LEFT JOIN lv ON l.category = lv.level
