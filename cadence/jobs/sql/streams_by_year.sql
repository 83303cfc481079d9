-- with: warehouse_models
SELECT release_year, CAST(sum(total_streams) AS BIGINT) AS total_streams, sum(track_count) AS track_count
FROM fsm WHERE release_year BETWEEN 2015 AND 2025 GROUP BY release_year ORDER BY release_year
