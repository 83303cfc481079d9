-- with: warehouse_models
SELECT track_id, track_name, artists, genre, streaming_counts, popularity_score
FROM fct ORDER BY streaming_counts DESC NULLS LAST, track_id LIMIT 10
