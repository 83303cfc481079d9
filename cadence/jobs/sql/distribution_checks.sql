WITH v AS (
    SELECT avg(tempo) AS mean_tempo, avg(popularity) AS mean_popularity,
        quantile_cont(energy, 0.5) AS median_energy, quantile_cont(stream_count, 0.99) AS p99
    FROM tracks_raw
)
SELECT 'mean_tempo' AS check_name, mean_tempo AS value, 80.0 AS min_bound, 160.0 AS max_bound, mean_tempo BETWEEN 80 AND 160 AS passed FROM v
UNION ALL SELECT 'mean_popularity', mean_popularity, 10.0, 80.0, mean_popularity BETWEEN 10 AND 80 FROM v
UNION ALL SELECT 'median_energy', median_energy, 0.2, 0.9, median_energy BETWEEN 0.2 AND 0.9 FROM v
UNION ALL SELECT 'p99_stream_count', CAST(p99 AS DOUBLE), 0.0, 1e10, p99 BETWEEN 0 AND 1e10 FROM v
