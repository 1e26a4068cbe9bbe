WITH l AS (SELECT list(category ORDER BY category) AS levels FROM (SELECT DISTINCT category FROM listings WHERE category IS NOT NULL))
SELECT row_id, list_transform(levels[2:], lambda x: CASE WHEN x = category THEN 1 ELSE 0 END) AS indicators FROM listings, l
