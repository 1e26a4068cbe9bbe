WITH placed AS (
  SELECT row_id, listing_ref, area, rooms, baths, year_built, zone_id, lower(trim(nfc_normalize(district))) AS place
  FROM listings
), refs AS (
  SELECT area, rooms, baths, year_built, zone_id, place, count(DISTINCT listing_ref) AS n, min(listing_ref) AS ref
  FROM placed
  WHERE listing_ref IS NOT NULL AND NOT isnan(area::DOUBLE) AND NOT isnan(rooms::DOUBLE) AND NOT isnan(baths::DOUBLE)
    AND NOT isnan(year_built::DOUBLE) AND NOT isnan(zone_id::DOUBLE)
  GROUP BY ALL
)
SELECT p.row_id, coalesce(r.n, 0) AS n_refs, CASE WHEN r.n = 1 THEN r.ref END AS listing_ref
FROM placed p
LEFT JOIN refs r ON p.area = r.area AND p.rooms = r.rooms AND p.baths = r.baths AND p.year_built = r.year_built
  AND p.zone_id = r.zone_id AND p.place = r.place
WHERE p.listing_ref IS NULL
