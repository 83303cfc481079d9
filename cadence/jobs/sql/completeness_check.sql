WITH s AS (SELECT count(*) AS n, count(album_name) AS a, count(genre) AS g, count(country) AS c, count(label) AS l FROM tracks_raw),
long AS (
    SELECT 'album_name' AS column_name, n, a AS nn FROM s UNION ALL SELECT 'genre', n, g FROM s
    UNION ALL SELECT 'country', n, c FROM s UNION ALL SELECT 'label', n, l FROM s
)
SELECT column_name, n AS total_rows, nn AS non_null_rows, nn / n AS completeness_ratio, 0.95 AS threshold_value
FROM long WHERE n > 0 AND nn / n < 0.95
