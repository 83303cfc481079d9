WITH cells AS (
    SELECT 'country' AS column_name, country AS raw_value FROM tracks_raw WHERE country IS NOT NULL
    UNION ALL SELECT 'genre', genre FROM tracks_raw WHERE genre IS NOT NULL
), vals AS (SELECT column_name, raw_value, count(*) AS rows, lower(trim(raw_value, E' \t\n\r\f\v')) AS bare FROM cells GROUP BY ALL),
resolved AS (
    SELECT *, CASE column_name
        WHEN 'country' THEN coalesce((SELECT min(country_code) FROM country_seed WHERE lower(country_code) = bare),
            (SELECT min(country_code) FROM country_seed WHERE lower(country_name) = bare))
        ELSE (SELECT min(genre_name) FROM genre_seed WHERE lower(genre_name) = bare) END AS entry,
        raw_value IN (SELECT country_code FROM country_seed) AND column_name = 'country'
            OR raw_value IN (SELECT genre_name FROM genre_seed) AND column_name = 'genre' AS exact
    FROM vals
)
SELECT column_name, raw_value, rows, CASE WHEN exact THEN raw_value ELSE entry END AS resolved_value,
    CASE WHEN exact THEN 'exact' WHEN entry IS NOT NULL THEN 'repaired' ELSE 'unknown' END AS status
FROM resolved
