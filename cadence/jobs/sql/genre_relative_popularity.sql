-- with: warehouse_models
SELECT track_id, genre, genre_avg_popularity, genre_avg_streams, genre_track_count, relative_popularity FROM enriched
