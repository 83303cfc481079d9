-- with: warehouse_models
SELECT genre_name, track_count, avg_popularity, total_streams, genre_size_tier
FROM dim_genres_tiered ORDER BY track_count DESC, genre_name LIMIT 15
