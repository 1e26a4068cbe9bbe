WITH t AS (SELECT dataset_id, price, trim(listed_on) AS s FROM listings WHERE isfinite(price)),
y AS (
    SELECT dataset_id, price,
           CASE
             WHEN regexp_full_match(s, '\d{4}') THEN s::INT
             WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN year(try_strptime(s, '%Y-%m-%d'))
             WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN year(try_strptime(s, '%Y-%m-%dT%H:%M:%S'))
             WHEN regexp_full_match(s, '\d{2}/\d{2}/\d{4}') THEN year(try_strptime(s, '%d/%m/%Y'))
           END AS year
    FROM t
)
SELECT dataset_id, year::INT AS year, count(*)::BIGINT AS n, round_even(avg(price), 2) AS mean_price
FROM y WHERE year IS NOT NULL GROUP BY dataset_id, year
