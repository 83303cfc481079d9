SELECT r.track_id, r.country, r._source_file
FROM tracks_raw r
WHERE r.country IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM country_seed s WHERE s.country_code = trim(r.country, ' '))
