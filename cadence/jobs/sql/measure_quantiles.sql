WITH cells AS (
    SELECT unnest(['energy', 'danceability', 'instrumentalness', 'tempo', 'loudness', 'duration_ms', 'popularity', 'stream_count']) AS column_name,
        unnest([energy, danceability, instrumentalness, tempo, loudness, duration_ms::DOUBLE, popularity::DOUBLE, stream_count::DOUBLE]) AS v
    FROM tracks_raw
)
SELECT column_name, unnest([0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])::DOUBLE AS quantile, count(v) AS non_null_rows,
    unnest(quantile_cont(v, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])) AS value
FROM cells GROUP BY column_name
