-- with: warehouse_models
SELECT genre, CAST(sum(total_streams) AS BIGINT) AS total_streams, sum(track_count) AS track_count
FROM fsm GROUP BY genre ORDER BY total_streams DESC NULLS LAST, genre LIMIT 10
