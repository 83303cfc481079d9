SELECT country AS orphaned_value, count(*) AS n_records
FROM tracks_raw r
WHERE country IS NOT NULL AND NOT EXISTS (SELECT 1 FROM country_seed s WHERE s.country_code = r.country)
GROUP BY country
