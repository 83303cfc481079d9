-- with: warehouse_models
SELECT track_id, genre, popularity_percentile_in_genre, is_genre_hit FROM enriched
