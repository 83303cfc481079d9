-- with: warehouse_models
SELECT track_id, streaming_tier, release_decade, audio_profile, loudness_category, danceability_category, valence_category FROM enriched
