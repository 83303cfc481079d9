-- with: warehouse_models
SELECT artist_id AS artist_sk, artist_name, track_count, total_streams, artist_tier
FROM profile_tiered ORDER BY total_streams DESC NULLS LAST, artist_id LIMIT 15
