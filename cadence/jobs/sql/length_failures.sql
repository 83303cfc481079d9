SELECT 'track_name' AS column_name, CAST(length(track_name) AS INTEGER) AS value_length, track_id, _source_file
FROM tracks_raw WHERE length(track_name) < 1 OR length(track_name) > 500
UNION ALL
SELECT 'artist_name', CAST(length(artist_name) AS INTEGER), track_id, _source_file
FROM tracks_raw WHERE length(artist_name) < 1 OR length(artist_name) > 1000
