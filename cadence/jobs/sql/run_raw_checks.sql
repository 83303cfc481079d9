WITH dup_track AS (
    SELECT count(*) AS c FROM (SELECT track_id FROM tracks_raw WHERE track_id IS NOT NULL GROUP BY track_id HAVING count(*) > 1)
), f AS (
    SELECT
        count(*) FILTER (WHERE track_name IS NULL) AS raw_not_null_track_name,
        count(*) FILTER (WHERE length(track_name) < 1 OR length(track_name) > 500) AS raw_length_between_track_name,
        count(*) FILTER (WHERE artist_name IS NULL) AS raw_not_null_artist_name,
        count(*) FILTER (WHERE length(artist_name) < 1 OR length(artist_name) > 1000) AS raw_length_between_artist_name,
        count(*) FILTER (WHERE album_name IS NULL) AS raw_not_null_album_name,
        count(*) FILTER (WHERE genre IS NULL) AS raw_not_null_genre,
        CASE WHEN count(DISTINCT genre) >= 100 THEN 1 ELSE 0 END AS raw_distinct_count_below_genre,
        count(*) FILTER (WHERE release_date IS NULL) AS raw_not_null_release_date,
        count(*) FILTER (WHERE country IS NULL) AS raw_not_null_country,
        CASE WHEN count(DISTINCT country) >= 200 THEN 1 ELSE 0 END AS raw_distinct_count_below_country,
        count(*) FILTER (WHERE label IS NULL) AS raw_not_null_label,
        count(*) FILTER (WHERE _loaded_at IS NULL) AS raw_not_null__loaded_at,
        count(*) FILTER (WHERE energy < 0 OR energy > 1) AS raw_between_energy,
        CASE WHEN quantile_cont(energy, 0.5) BETWEEN 0.2 AND 0.9 THEN 0 ELSE 1 END AS raw_median_between_energy,
        count(*) FILTER (WHERE danceability < 0 OR danceability > 1) AS raw_between_danceability,
        count(*) FILTER (WHERE instrumentalness < 0 OR instrumentalness > 1) AS raw_between_instrumentalness,
        count(*) FILTER (WHERE tempo < 40 OR tempo > 250) AS raw_between_tempo,
        CASE WHEN avg(tempo) BETWEEN 80 AND 160 THEN 0 ELSE 1 END AS raw_mean_between_tempo,
        count(*) FILTER (WHERE loudness < -60 OR loudness > 5) AS raw_between_loudness,
        count(*) FILTER (WHERE popularity < 0 OR popularity > 100) AS raw_between_popularity,
        CASE WHEN avg(popularity) BETWEEN 10 AND 80 THEN 0 ELSE 1 END AS raw_mean_between_popularity,
        count(*) FILTER (WHERE stream_count < 0) AS raw_between_stream_count,
        CASE WHEN quantile_cont(stream_count, 0.99) BETWEEN 0 AND 1e10 THEN 0 ELSE 1 END AS raw_quantile_between_stream_count,
        count(*) FILTER (WHERE explicit IS NOT NULL AND CAST(explicit AS VARCHAR) NOT IN ('0', '1')) AS raw_accepted_values_explicit,
        count(*) FILTER (WHERE "mode" IS NOT NULL AND CAST("mode" AS VARCHAR) NOT IN ('0', '1')) AS raw_accepted_values_mode,
        CASE WHEN count(*) BETWEEN 100 AND 200000 THEN 0 ELSE 1 END AS raw_row_count_between_table
    FROM tracks_raw
), long AS (
    UNPIVOT f ON COLUMNS(*) INTO NAME check_id VALUE failures
)
SELECT c.check_id, c.check_type, c.severity,
    CAST(CASE WHEN c.check_id = 'raw_unique_track_id' THEN (SELECT c FROM dup_track) ELSE l.failures END AS BIGINT) AS failures,
    CASE WHEN CASE WHEN c.check_id = 'raw_unique_track_id' THEN (SELECT c FROM dup_track) ELSE l.failures END = 0 THEN 'pass' ELSE c.severity END AS status
FROM check_catalog c LEFT JOIN long l ON l.check_id = c.check_id
