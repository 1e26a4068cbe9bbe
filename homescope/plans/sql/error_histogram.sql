WITH u AS (
    SELECT DISTINCT run_id, row_id, split, task, actual, predicted, score FROM run_predictions
    WHERE task = 'regression' AND split = 'test' AND predicted IS NOT NULL AND NOT isnan(predicted)
),
r AS (SELECT run_id, actual - predicted AS e FROM u),
s AS (SELECT run_id, min(e) AS lo, max(e) AS hi, (max(e) - min(e)) / 12 AS width FROM r GROUP BY run_id),
b AS (SELECT run_id, lo, hi, width, i, lo + i * width AS lower, lo + (i + 1) * width AS upper FROM s, range(12) t(i) WHERE i = 0 OR lo < hi)
SELECT b.run_id, i::INT AS bin, printf('%.0f', round_even(lower, 0)) AS label, count(*)::BIGINT AS count
FROM b JOIN r ON r.run_id = b.run_id AND (lo = hi OR (e >= lower AND (e < upper OR i = 11)))
GROUP BY b.run_id, i, lower
