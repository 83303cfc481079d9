SELECT 'genre' AS column_name, count(DISTINCT genre) AS distinct_count, CAST(100 AS BIGINT) AS limit_value, count(DISTINCT genre) < 100 AS passed FROM tracks_raw
UNION ALL
SELECT 'country', count(DISTINCT country), CAST(200 AS BIGINT), count(DISTINCT country) < 200 FROM tracks_raw
