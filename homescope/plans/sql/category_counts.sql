SELECT dataset_id, category AS value, count(*)::BIGINT AS count
FROM listings WHERE category IS NOT NULL GROUP BY dataset_id, category
