SELECT row_id,
       (CASE WHEN price < 150000 THEN 80 WHEN price > 600000 THEN 30 ELSE 50 END)::INT AS demand,
       CASE WHEN price < 150000 THEN 'high' WHEN price > 600000 THEN 'low' ELSE 'medium' END AS level,
       (CASE WHEN price < 150000 THEN 45 WHEN price > 600000 THEN 120 ELSE 90 END)::INT AS days_min,
       (CASE WHEN price < 150000 THEN 75 WHEN price > 600000 THEN 180 ELSE 120 END)::INT AS days_max
FROM listings WHERE isfinite(price)
