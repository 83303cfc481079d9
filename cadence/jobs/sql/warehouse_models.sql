-- Common table expressions of the warehouse models, in plain SQL.
-- Files that start with "-- with: warehouse_models" are run after this list.
-- Exact rounding: a mean of n values with sum s to p places, half away from
-- zero, is sign(s) * ((2 |s| 10^p + n) // (2 n)) / 10^p over integers.
staged AS (
    SELECT
        md5(coalesce(track_name, '_dbt_utils_surrogate_key_null_') || '-'
            || coalesce(artist_name, '_dbt_utils_surrogate_key_null_') || '-'
            || coalesce(album_name, '_dbt_utils_surrogate_key_null_')) AS track_id,
        trim(track_name, ' ') AS track_name,
        trim(artist_name, ' ') AS artist_names_raw,
        trim(album_name, ' ') AS album_name,
        trim(genre, ' ') AS genre,
        trim(country, ' ') AS country,
        trim(label, ' ') AS record_label,
        release_date AS release_date_raw,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(substr(release_date, 1, 4) AS INTEGER)
             WHEN regexp_full_match(release_date, '[0-9]{4}') THEN CAST(release_date AS INTEGER) END AS release_year,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(substr(release_date, 6, 2) AS INTEGER) END AS release_month,
        CAST(CAST(energy AS VARCHAR) AS DECIMAL(5, 4)) AS energy,
        CAST(CAST(danceability AS VARCHAR) AS DECIMAL(5, 4)) AS danceability,
        CAST(CAST(instrumentalness AS VARCHAR) AS DECIMAL(5, 4)) AS instrumentalness,
        CAST(round((CAST(CAST(energy AS VARCHAR) AS DECIMAL(30, 18)) + CAST(CAST(danceability AS VARCHAR) AS DECIMAL(30, 18))) * 0.5, 4) AS DECIMAL(5, 4)) AS valence,
        CAST(CAST(tempo AS VARCHAR) AS DECIMAL(6, 2)) AS tempo_bpm,
        CAST(CAST(loudness AS VARCHAR) AS DECIMAL(6, 2)) AS loudness_db,
        CAST(popularity AS INTEGER) AS popularity_score,
        CAST(stream_count AS BIGINT) AS streaming_counts,
        CASE WHEN popularity >= 80 THEN 'Very Popular' WHEN popularity >= 60 THEN 'Popular'
             WHEN popularity >= 40 THEN 'Moderate' WHEN popularity >= 20 THEN 'Low' ELSE 'Very Low' END AS popularity_tier,
        CASE WHEN tempo < 80 THEN 'Slow' WHEN tempo < 120 THEN 'Moderate' WHEN tempo < 160 THEN 'Fast' ELSE 'Very Fast' END AS tempo_category,
        CASE WHEN CAST(CAST(energy AS VARCHAR) AS DECIMAL(30, 18)) < 0.33 THEN 'Low Energy'
             WHEN CAST(CAST(energy AS VARCHAR) AS DECIMAL(30, 18)) < 0.66 THEN 'Medium Energy' ELSE 'High Energy' END AS energy_category,
        CAST(round((CAST(CAST(energy AS VARCHAR) AS DECIMAL(30, 18)) + CAST(CAST(danceability AS VARCHAR) AS DECIMAL(30, 18))) * 0.5, 4) AS DECIMAL(5, 4)) AS mood_score,
        _loaded_at,
        TIMESTAMP '2027-01-07 00:00:00' AS _processed_at,
        'run-0001' AS _run_id
    FROM tracks_raw
    WHERE track_name IS NOT NULL
),
dedup_ranked AS (
    SELECT *,
        row_number() OVER g_ordered AS _rn,
        count(*) OVER g AS duplicate_count
    FROM staged
    WINDOW g AS (PARTITION BY lower(trim(track_name, ' ')), lower(trim(artist_names_raw, ' ')), coalesce(lower(trim(album_name, ' ')), '')),
           g_ordered AS (PARTITION BY lower(trim(track_name, ' ')), lower(trim(artist_names_raw, ' ')), coalesce(lower(trim(album_name, ' ')), '')
                         ORDER BY popularity_score DESC NULLS LAST, streaming_counts DESC NULLS LAST, track_id,
                                  epoch_us(_loaded_at) DESC NULLS LAST,
                                  md5(concat_ws('|', coalesce(genre, '␀'), coalesce(country, '␀'), coalesce(record_label, '␀'),
                                      coalesce(release_date_raw, '␀'), coalesce(CAST(energy AS VARCHAR), '␀'),
                                      coalesce(CAST(danceability AS VARCHAR), '␀'), coalesce(CAST(instrumentalness AS VARCHAR), '␀'),
                                      coalesce(CAST(tempo_bpm AS VARCHAR), '␀'), coalesce(CAST(loudness_db AS VARCHAR), '␀'))))
),
dedup AS (
    SELECT * EXCLUDE (_rn, duplicate_count), 1 AS duplicate_rank, duplicate_count, duplicate_count > 1 AS had_duplicates
    FROM dedup_ranked WHERE _rn = 1
),
genre_stats AS (
    SELECT genre AS _g, avg(popularity_score) AS genre_avg_popularity, avg(streaming_counts) AS genre_avg_streams,
           count(*) AS genre_track_count, sum(popularity_score) AS _ps, count(popularity_score) AS _pn
    FROM dedup WHERE genre IS NOT NULL GROUP BY genre
),
ranked AS (
    SELECT track_id,
        rank() OVER (PARTITION BY genre ORDER BY popularity_score ASC NULLS LAST) - 1 AS _gb,
        count(*) OVER (PARTITION BY genre) AS _gn,
        rank() OVER (ORDER BY streaming_counts ASC NULLS LAST) - 1 AS _sb,
        count(*) OVER () AS _sn
    FROM dedup
),
enriched AS (
    SELECT d.* EXCLUDE (duplicate_rank, duplicate_count),
        CASE WHEN streaming_counts >= 1000000000 THEN 'Billion Club' WHEN streaming_counts >= 500000000 THEN '500M+'
             WHEN streaming_counts >= 100000000 THEN '100M+' WHEN streaming_counts >= 50000000 THEN '50M+'
             WHEN streaming_counts >= 10000000 THEN '10M+' WHEN streaming_counts >= 1000000 THEN '1M+'
             WHEN streaming_counts >= 100000 THEN '100K+' ELSE 'Under 100K' END AS streaming_tier,
        CASE WHEN release_year >= 2020 THEN '2020s' WHEN release_year >= 2015 THEN '2015-2019' ELSE 'Pre-2015' END AS release_decade,
        CASE WHEN instrumentalness > 0.5 THEN 'Instrumental'
             WHEN energy > 0.7 AND danceability > 0.6 THEN 'High Energy Dance'
             WHEN valence > 0.7 AND energy > 0.5 THEN 'Upbeat'
             WHEN valence < 0.3 AND energy < 0.4 THEN 'Melancholic'
             WHEN danceability > 0.7 THEN 'Dance'
             WHEN energy < 0.4 THEN 'Chill' ELSE 'Balanced' END AS audio_profile,
        CASE WHEN loudness_db >= -5 THEN 'Very Loud' WHEN loudness_db >= -8 THEN 'Loud' WHEN loudness_db >= -12 THEN 'Moderate'
             WHEN loudness_db >= -20 THEN 'Quiet' ELSE 'Very Quiet' END AS loudness_category,
        CASE WHEN danceability >= 0.8 THEN 'Very Danceable' WHEN danceability >= 0.6 THEN 'Danceable'
             WHEN danceability >= 0.4 THEN 'Moderate' ELSE 'Low Danceability' END AS danceability_category,
        CASE WHEN valence >= 0.8 THEN 'Very Positive' WHEN valence >= 0.6 THEN 'Positive' WHEN valence >= 0.4 THEN 'Neutral'
             WHEN valence >= 0.2 THEN 'Melancholic' ELSE 'Very Dark' END AS valence_category,
        CASE WHEN s._pn IS NULL OR s._pn = 0 THEN 'Unknown'
             WHEN CAST(d.popularity_score AS HUGEINT) * s._pn * 2 >= s._ps * 3 THEN 'Above Average'
             WHEN CAST(d.popularity_score AS HUGEINT) * s._pn * 4 >= s._ps * 3 THEN 'Average'
             ELSE 'Below Average' END AS relative_popularity,
        CAST(CASE WHEN r._gn > 1 THEN CAST((20000 * r._gb + (r._gn - 1)) // (2 * (r._gn - 1)) AS DECIMAL(18, 0)) * 0.01 ELSE 0 END AS DECIMAL(5, 2)) AS popularity_percentile_in_genre,
        CAST(CASE WHEN r._sn > 1 THEN CAST((20000 * r._sb + (r._sn - 1)) // (2 * (r._sn - 1)) AS DECIMAL(18, 0)) * 0.01 ELSE 0 END AS DECIMAL(5, 2)) AS streaming_percentile,
        CASE WHEN r._gn > 1 THEN 10 * r._gb >= 9 * (r._gn - 1) ELSE false END AS is_genre_hit,
        s.genre_avg_popularity, s.genre_avg_streams, s.genre_track_count
    FROM dedup d
    JOIN ranked r USING (track_id)
    LEFT JOIN genre_stats s ON d.genre = s._g
),
credits AS (
    SELECT track_id, artist_name, popularity_score, streaming_counts, genre, country, release_year
    FROM (
        SELECT track_id, popularity_score, streaming_counts, genre, country, release_year,
            regexp_replace(piece, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS artist_name
        FROM dedup, unnest(string_split(
            regexp_replace(regexp_replace(regexp_replace(artist_names_raw, ' feat\.? ', ';', 'gi'), ' ft\.? ', ';', 'gi'), ' featuring ', ';', 'gi'),
            ';')) AS t(piece)
    ) WHERE artist_name <> ''
),
artist_base AS (
    SELECT lower(artist_name) AS artist_name_normalized, min(artist_name) AS artist_name,
        count(DISTINCT track_id) AS track_count,
        sum(popularity_score) AS _ps, count(popularity_score) AS _pn,
        max(popularity_score) AS max_popularity, min(popularity_score) AS min_popularity,
        sum(streaming_counts) AS _ss, count(streaming_counts) AS _sn,
        count(DISTINCT genre) AS genre_count, count(DISTINCT country) AS country_count,
        min(release_year) AS first_release_year, max(release_year) AS last_release_year
    FROM credits GROUP BY 1
),
artist_genre_mode AS (
    SELECT k, v AS primary_genre FROM (
        SELECT lower(artist_name) AS k, genre AS v, row_number() OVER (PARTITION BY lower(artist_name) ORDER BY count(*) DESC, genre) AS rn
        FROM credits WHERE genre IS NOT NULL GROUP BY 1, 2) WHERE rn = 1
),
artist_country_mode AS (
    SELECT k, v AS primary_country FROM (
        SELECT lower(artist_name) AS k, country AS v, row_number() OVER (PARTITION BY lower(artist_name) ORDER BY count(*) DESC, country) AS rn
        FROM credits WHERE country IS NOT NULL GROUP BY 1, 2) WHERE rn = 1
),
profile AS (
    SELECT md5(b.artist_name_normalized) AS artist_id, b.artist_name, b.artist_name_normalized, b.track_count,
        CASE WHEN _pn > 0 THEN sign(_ps) * ((2 * abs(CAST(_ps AS HUGEINT)) * 100 + _pn) // (2 * _pn)) / 100.0 END AS avg_popularity,
        b.max_popularity, b.min_popularity, CAST(_ss AS BIGINT) AS total_streams,
        CASE WHEN _sn > 0 THEN sign(_ss) * ((2 * abs(CAST(_ss AS HUGEINT)) + _sn) // (2 * _sn)) * 1.0 END AS avg_streams_per_track,
        b.genre_count, g.primary_genre, b.country_count, c.primary_country,
        b.first_release_year, b.last_release_year, b.last_release_year - b.first_release_year AS career_span_years
    FROM artist_base b
    LEFT JOIN artist_genre_mode g ON g.k = b.artist_name_normalized
    LEFT JOIN artist_country_mode c ON c.k = b.artist_name_normalized
),
profile_tiered AS (
    SELECT *,
        CASE WHEN track_count >= 50 AND avg_popularity >= 60 THEN 'Top Tier'
             WHEN track_count >= 20 AND avg_popularity >= 40 THEN 'Established'
             WHEN track_count >= 5 AND avg_popularity >= 20 THEN 'Rising' ELSE 'Emerging' END AS artist_tier,
        CASE WHEN total_streams >= 1000000000 THEN 'Billion+' WHEN total_streams >= 100000000 THEN '100M+'
             WHEN total_streams >= 10000000 THEN '10M+' WHEN total_streams >= 1000000 THEN '1M+' ELSE 'Under 1M' END AS streaming_tier
    FROM profile
),
dim_genres AS (
    SELECT md5(genre) AS genre_sk, genre AS genre_name, count(*) AS track_count, count(DISTINCT artist_names_raw) AS artist_count,
        sign(sum(popularity_score)) * ((2 * abs(CAST(sum(popularity_score) AS HUGEINT)) * 100 + count(popularity_score)) // (2 * nullif(count(popularity_score), 0))) / 100.0 AS avg_popularity,
        round(stddev_samp(popularity_score), 2) AS stddev_popularity,
        max(popularity_score) AS max_popularity, min(popularity_score) AS min_popularity,
        CAST(sum(streaming_counts) AS BIGINT) AS total_streams,
        sign(sum(streaming_counts)) * ((2 * abs(CAST(sum(streaming_counts) AS HUGEINT)) + count(streaming_counts)) // (2 * nullif(count(streaming_counts), 0))) * 1.0 AS avg_streams_per_track,
        sign(sum(danceability)) * ((2 * abs(CAST(sum(danceability) * 10000 AS HUGEINT)) * 10000 + count(danceability) * 10000) // (2 * nullif(count(danceability), 0) * 10000)) / 10000.0 AS avg_danceability,
        sign(sum(energy)) * ((2 * abs(CAST(sum(energy) * 10000 AS HUGEINT)) * 10000 + count(energy) * 10000) // (2 * nullif(count(energy), 0) * 10000)) / 10000.0 AS avg_energy,
        sign(sum(valence)) * ((2 * abs(CAST(sum(valence) * 10000 AS HUGEINT)) * 10000 + count(valence) * 10000) // (2 * nullif(count(valence), 0) * 10000)) / 10000.0 AS avg_valence,
        sign(sum(instrumentalness)) * ((2 * abs(CAST(sum(instrumentalness) * 10000 AS HUGEINT)) * 10000 + count(instrumentalness) * 10000) // (2 * nullif(count(instrumentalness), 0) * 10000)) / 10000.0 AS avg_instrumentalness,
        sign(sum(tempo_bpm)) * ((2 * abs(CAST(sum(tempo_bpm) * 100 AS HUGEINT)) * 100 + count(tempo_bpm) * 100) // (2 * nullif(count(tempo_bpm), 0) * 100)) / 100.0 AS avg_tempo,
        sign(sum(loudness_db)) * ((2 * abs(CAST(sum(loudness_db) * 100 AS HUGEINT)) * 100 + count(loudness_db) * 100) // (2 * nullif(count(loudness_db), 0) * 100)) / 100.0 AS avg_loudness,
        sign(sum(mood_score)) * ((2 * abs(CAST(sum(mood_score) * 10000 AS HUGEINT)) * 10000 + count(mood_score) * 10000) // (2 * nullif(count(mood_score), 0) * 10000)) / 10000.0 AS avg_mood_score,
        ((2 * count(*) FILTER (WHERE energy_category = 'High Energy') * 10000 + count(*)) // (2 * count(*))) / 10000.0 AS pct_high_energy,
        ((2 * count(*) FILTER (WHERE danceability_category IN ('Very Danceable', 'Danceable')) * 10000 + count(*)) // (2 * count(*))) / 10000.0 AS pct_danceable,
        ((2 * count(*) FILTER (WHERE valence_category IN ('Very Positive', 'Positive')) * 10000 + count(*)) // (2 * count(*))) / 10000.0 AS pct_positive_mood,
        ((2 * count(*) FILTER (WHERE is_genre_hit) * 10000 + count(*)) // (2 * count(*))) / 10000.0 AS hit_rate,
        count(DISTINCT release_year) AS years_active
    FROM enriched e WHERE genre IS NOT NULL GROUP BY genre
),
genre_decade_mode AS (
    SELECT k, v AS dominant_decade FROM (
        SELECT genre AS k, release_decade AS v, row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, release_decade) AS rn
        FROM enriched WHERE genre IS NOT NULL GROUP BY 1, 2) WHERE rn = 1
),
dim_genres_tiered AS (
    SELECT dim_genres.*, genre_decade_mode.dominant_decade,
        CASE WHEN avg_energy > 0.7 AND avg_danceability > 0.6 THEN 'High Energy Dance'
             WHEN avg_instrumentalness > 0.5 THEN 'Instrumental'
             WHEN avg_valence < 0.3 AND avg_energy < 0.4 THEN 'Melancholic'
             WHEN avg_danceability > 0.7 THEN 'Dance-Focused'
             WHEN avg_energy < 0.4 THEN 'Chill/Ambient' ELSE 'Balanced' END AS genre_profile,
        CASE WHEN track_count >= 5000 THEN 'Major Genre' WHEN track_count >= 1000 THEN 'Established Genre'
             WHEN track_count >= 100 THEN 'Niche Genre' ELSE 'Micro Genre' END AS genre_size_tier
    FROM dim_genres LEFT JOIN genre_decade_mode ON genre_decade_mode.k = dim_genres.genre_name
),
fct AS (
    SELECT md5(track_id) AS track_sk, track_id,
        CASE WHEN genre IN (SELECT genre_name FROM dim_genres) THEN md5(genre) END AS genre_sk,
        CASE WHEN country IS NOT NULL THEN md5(country) END AS country_sk,
        CASE WHEN record_label IS NOT NULL AND record_label <> '' THEN md5(record_label) END AS label_sk,
        CASE WHEN release_year BETWEEN 2015 AND 2025 AND release_month BETWEEN 1 AND 12
             THEN md5(printf('%04d-%02d-01 00:00:00', release_year, release_month)) END AS release_date_sk,
        track_name, artist_names_raw AS artists, genre, country, record_label, release_year, release_month,
        popularity_score, streaming_counts, TIMESTAMP '2027-01-07 00:00:00' AS updated_at,
        energy, danceability, valence, tempo_bpm, mood_score, popularity_tier, streaming_tier, is_genre_hit,
        energy_category, danceability_category, valence_category, _processed_at
    FROM enriched
),
fsm AS (
    SELECT genre, country, release_year, count(*) AS track_count, count(DISTINCT artists) AS artist_count,
        CAST(sum(streaming_counts) AS BIGINT) AS total_streams,
        sign(sum(streaming_counts)) * ((2 * abs(CAST(sum(streaming_counts) AS HUGEINT)) + count(streaming_counts)) // (2 * nullif(count(streaming_counts), 0))) * 1.0 AS avg_streams_per_track,
        max(streaming_counts) AS max_streams, min(streaming_counts) AS min_streams,
        sign(sum(popularity_score)) * ((2 * abs(CAST(sum(popularity_score) AS HUGEINT)) * 100 + count(popularity_score)) // (2 * nullif(count(popularity_score), 0))) / 100.0 AS avg_popularity,
        round(stddev_samp(popularity_score), 2) AS stddev_popularity,
        max(popularity_score) AS max_popularity,
        sign(sum(danceability)) * ((2 * abs(CAST(sum(danceability) * 10000 AS HUGEINT)) * 10000 + count(danceability) * 10000) // (2 * nullif(count(danceability), 0) * 10000)) / 10000.0 AS avg_danceability,
        sign(sum(energy)) * ((2 * abs(CAST(sum(energy) * 10000 AS HUGEINT)) * 10000 + count(energy) * 10000) // (2 * nullif(count(energy), 0) * 10000)) / 10000.0 AS avg_energy,
        sign(sum(valence)) * ((2 * abs(CAST(sum(valence) * 10000 AS HUGEINT)) * 10000 + count(valence) * 10000) // (2 * nullif(count(valence), 0) * 10000)) / 10000.0 AS avg_valence,
        sign(sum(tempo_bpm)) * ((2 * abs(CAST(sum(tempo_bpm) * 100 AS HUGEINT)) * 100 + count(tempo_bpm) * 100) // (2 * nullif(count(tempo_bpm), 0) * 100)) / 100.0 AS avg_tempo,
        sign(sum(mood_score)) * ((2 * abs(CAST(sum(mood_score) * 10000 AS HUGEINT)) * 10000 + count(mood_score) * 10000) // (2 * nullif(count(mood_score), 0) * 10000)) / 10000.0 AS avg_mood_score,
        count(*) FILTER (WHERE popularity_tier = 'Very Popular') AS very_popular_count,
        count(*) FILTER (WHERE popularity_tier = 'Popular') AS popular_count,
        count(*) FILTER (WHERE streaming_tier = 'Billion Club') AS billion_club_count,
        count(*) FILTER (WHERE is_genre_hit) AS hit_count,
        count(*) FILTER (WHERE energy_category = 'High Energy') AS high_energy_count,
        count(*) FILTER (WHERE danceability_category IN ('Very Danceable', 'Danceable')) AS danceable_count,
        count(*) FILTER (WHERE valence_category IN ('Very Positive', 'Positive')) AS positive_mood_count
    FROM fct WHERE genre IS NOT NULL AND country IS NOT NULL AND release_year IS NOT NULL
    GROUP BY genre, country, release_year
),
score_stats AS (
    SELECT count(*) AS n, count(track_name) AS c_name, count(genre) AS c_genre, count(country) AS c_country,
        count(*) FILTER (WHERE popularity_score BETWEEN 0 AND 100) AS c_pop,
        count(*) FILTER (WHERE danceability BETWEEN 0 AND 1 AND energy BETWEEN 0 AND 1 AND valence BETWEEN 0 AND 1) AS c_audio,
        count(*) FILTER (WHERE tempo_bpm BETWEEN 40 AND 250) AS c_tempo,
        count(*) FILTER (WHERE genre_sk IS NULL OR genre_sk IN (SELECT genre_sk FROM dim_genres)) AS c_gfk,
        count(*) FILTER (WHERE country_sk IS NULL OR country_sk IN (SELECT md5(country) FROM enriched WHERE country IS NOT NULL)) AS c_cfk,
        count(*) FILTER (WHERE popularity_tier IN ('Very Popular', 'Popular', 'Moderate', 'Low', 'Very Low')) AS c_tier,
        count(*) FILTER (WHERE streaming_counts >= 0) AS c_streams,
        count(*) FILTER (WHERE release_year BETWEEN 2015 AND 2025) AS c_year, count(release_year) AS n_year,
        count(DISTINCT track_id) AS c_unique,
        max(_processed_at) AS latest
    FROM fct
),
score_long AS (
    SELECT n, 'Completeness' AS dimension, 'track_name_completeness' AS metric_name, c_name AS num, n AS den, 0.95 AS threshold_value FROM score_stats
    UNION ALL SELECT n, 'Completeness', 'genre_completeness', c_genre, n, 0.90 FROM score_stats
    UNION ALL SELECT n, 'Completeness', 'country_completeness', c_country, n, 0.85 FROM score_stats
    UNION ALL SELECT n, 'Accuracy', 'popularity_in_range', c_pop, n, 0.999 FROM score_stats
    UNION ALL SELECT n, 'Accuracy', 'audio_features_valid', c_audio, n, 0.999 FROM score_stats
    UNION ALL SELECT n, 'Accuracy', 'tempo_reasonable', c_tempo, n, 0.95 FROM score_stats
    UNION ALL SELECT n, 'Consistency', 'genre_fk_valid', c_gfk, n, 0.99 FROM score_stats
    UNION ALL SELECT n, 'Consistency', 'country_fk_valid', c_cfk, n, 0.99 FROM score_stats
    UNION ALL SELECT n, 'Validity', 'popularity_tier_valid', c_tier, n, 1.0 FROM score_stats
    UNION ALL SELECT n, 'Validity', 'streaming_counts_positive', c_streams, n, 1.0 FROM score_stats
    UNION ALL SELECT n, 'Validity', 'release_year_valid', c_year, n_year, 0.95 FROM score_stats
    UNION ALL SELECT n, 'Uniqueness', 'track_id_unique', c_unique, n, 1.0 FROM score_stats
),
scorecard AS (
    SELECT dimension, 'fct_tracks' AS table_name, metric_name,
        CASE WHEN n > 0 AND den > 0 THEN ((2 * num * 10000 + den) // (2 * den)) / 10000.0 END AS metric_value,
        CAST(threshold_value AS DOUBLE) AS threshold_value,
        CASE WHEN n > 0 AND den > 0 THEN CAST(num AS DECIMAL(38, 6)) >= CAST(threshold_value AS DECIMAL(10, 4)) * den END AS passed,
        TIMESTAMP '2027-01-07 00:00:00' AS calculated_at, 'run-0001' AS run_id
    FROM score_long
    UNION ALL
    SELECT 'Timeliness', 'fct_tracks', 'data_freshness_hours',
        CASE WHEN n > 0 THEN round(epoch_us(TIMESTAMP '2027-01-07 00:00:00' - latest) / 3600000000.0, 4) END, 48.0,
        CASE WHEN n > 0 THEN epoch_us(TIMESTAMP '2027-01-07 00:00:00' - latest) <= 48 * 3600000000 END,
        TIMESTAMP '2027-01-07 00:00:00', 'run-0001'
    FROM score_stats
)
