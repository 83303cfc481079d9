-- with: warehouse_models
SELECT genre, country, release_year AS year, track_count, total_streams, avg_popularity
FROM fsm ORDER BY total_streams DESC NULLS LAST, genre, country, release_year LIMIT 20
