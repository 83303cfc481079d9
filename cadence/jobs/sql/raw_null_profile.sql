WITH n AS (SELECT count(*) AS n FROM tracks_raw),
c AS (
    SELECT 'track_id' AS column_name, count(*) FILTER (WHERE track_id IS NULL) AS null_rows, count(*) FILTER (WHERE trim(track_id, ' ') = '') AS blank_rows FROM tracks_raw
    UNION ALL SELECT 'track_name', count(*) FILTER (WHERE track_name IS NULL), count(*) FILTER (WHERE trim(track_name, ' ') = '') FROM tracks_raw
    UNION ALL SELECT 'artist_name', count(*) FILTER (WHERE artist_name IS NULL), count(*) FILTER (WHERE trim(artist_name, ' ') = '') FROM tracks_raw
    UNION ALL SELECT 'album_name', count(*) FILTER (WHERE album_name IS NULL), count(*) FILTER (WHERE trim(album_name, ' ') = '') FROM tracks_raw
    UNION ALL SELECT 'genre', count(*) FILTER (WHERE genre IS NULL), count(*) FILTER (WHERE trim(genre, ' ') = '') FROM tracks_raw
    UNION ALL SELECT 'release_date', count(*) FILTER (WHERE release_date IS NULL), count(*) FILTER (WHERE trim(release_date, ' ') = '') FROM tracks_raw
    UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL), count(*) FILTER (WHERE trim(country, ' ') = '') FROM tracks_raw
    UNION ALL SELECT 'label', count(*) FILTER (WHERE label IS NULL), count(*) FILTER (WHERE trim(label, ' ') = '') FROM tracks_raw
    UNION ALL SELECT 'explicit', count(*) FILTER (WHERE explicit IS NULL), 0 FROM tracks_raw
    UNION ALL SELECT 'energy', count(*) FILTER (WHERE energy IS NULL), 0 FROM tracks_raw
    UNION ALL SELECT 'danceability', count(*) FILTER (WHERE danceability IS NULL), 0 FROM tracks_raw
    UNION ALL SELECT 'instrumentalness', count(*) FILTER (WHERE instrumentalness IS NULL), 0 FROM tracks_raw
    UNION ALL SELECT 'tempo', count(*) FILTER (WHERE tempo IS NULL), 0 FROM tracks_raw
    UNION ALL SELECT 'loudness', count(*) FILTER (WHERE loudness IS NULL), 0 FROM tracks_raw
    UNION ALL SELECT 'duration_ms', count(*) FILTER (WHERE duration_ms IS NULL), 0 FROM tracks_raw
    UNION ALL SELECT 'key', count(*) FILTER (WHERE "key" IS NULL), 0 FROM tracks_raw
    UNION ALL SELECT 'mode', count(*) FILTER (WHERE "mode" IS NULL), 0 FROM tracks_raw
    UNION ALL SELECT 'popularity', count(*) FILTER (WHERE popularity IS NULL), 0 FROM tracks_raw
    UNION ALL SELECT 'stream_count', count(*) FILTER (WHERE stream_count IS NULL), 0 FROM tracks_raw
    UNION ALL SELECT '_loaded_at', count(*) FILTER (WHERE _loaded_at IS NULL), 0 FROM tracks_raw
    UNION ALL SELECT '_source_file', count(*) FILTER (WHERE _source_file IS NULL), count(*) FILTER (WHERE trim(_source_file, ' ') = '') FROM tracks_raw
)
SELECT column_name, null_rows, blank_rows, CASE WHEN n > 0 THEN (n - null_rows) / n END AS non_null_ratio FROM c, n
