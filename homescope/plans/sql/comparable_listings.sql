WITH parsed AS (
  SELECT request_id, CASE WHEN json_valid(inputs) THEN inputs::JSON END AS j FROM appraisal_requests
), wanted AS (
  SELECT request_id, TRY_CAST(j->>'$.area' AS DOUBLE) AS own, TRY_CAST(j->>'$.rooms' AS DOUBLE) AS rooms,
         TRY_CAST(j->>'$.zone_id' AS DOUBLE) AS zone_id
  FROM parsed WHERE json_type(j) = 'OBJECT'
), once AS (
  SELECT min(row_id) AS row_id, * EXCLUDE (row_id)
  FROM listings WHERE isfinite(price) AND price > 0 AND isfinite(area) AND area > 0
  GROUP BY ALL
), ranked AS (
  SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY abs(area - own), row_id)::INT AS rank,
         row_id, price, area, own
  FROM wanted JOIN once USING (rooms, zone_id) WHERE own > 0
)
SELECT request_id, rank, row_id, price, area, own * median(price / area) OVER (PARTITION BY request_id) AS estimate
FROM ranked WHERE rank <= 5
