SELECT column_name, value, track_id, _source_file FROM (
    SELECT 'energy' AS column_name, energy AS value, track_id, _source_file FROM tracks_raw WHERE energy < 0 OR energy > 1
    UNION ALL SELECT 'danceability', danceability, track_id, _source_file FROM tracks_raw WHERE danceability < 0 OR danceability > 1
    UNION ALL SELECT 'instrumentalness', instrumentalness, track_id, _source_file FROM tracks_raw WHERE instrumentalness < 0 OR instrumentalness > 1
    UNION ALL SELECT 'tempo', tempo, track_id, _source_file FROM tracks_raw WHERE tempo < 40 OR tempo > 250
    UNION ALL SELECT 'loudness', loudness, track_id, _source_file FROM tracks_raw WHERE loudness < -60 OR loudness > 5
    UNION ALL SELECT 'popularity', CAST(popularity AS DOUBLE), track_id, _source_file FROM tracks_raw WHERE popularity < 0 OR popularity > 100
    UNION ALL SELECT 'stream_count', CAST(stream_count AS DOUBLE), track_id, _source_file FROM tracks_raw WHERE stream_count < 0
)
