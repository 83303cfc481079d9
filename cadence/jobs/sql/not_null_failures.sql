SELECT 'track_name' AS column_name, track_id, _source_file FROM tracks_raw WHERE track_name IS NULL
UNION ALL
SELECT 'artist_name' AS column_name, track_id, _source_file FROM tracks_raw WHERE artist_name IS NULL
