-- with: warehouse_models
, f AS (
    SELECT CAST(danceability AS DOUBLE) AS danceability, CAST(energy AS DOUBLE) AS energy, CAST(valence AS DOUBLE) AS valence,
        CAST(tempo_bpm AS DOUBLE) AS tempo_bpm, CAST(loudness_db AS DOUBLE) AS loudness_db,
        CAST(e.popularity_score AS DOUBLE) AS popularity_score, CAST(e.streaming_counts AS DOUBLE) AS streaming_counts
    FROM enriched e WHERE danceability IS NOT NULL
), pairs AS (
    SELECT * FROM (VALUES
        (1, 'danceability', 'energy'), (2, 'danceability', 'valence'), (3, 'danceability', 'tempo_bpm'),
        (4, 'danceability', 'loudness_db'), (5, 'danceability', 'popularity_score'), (6, 'danceability', 'streaming_counts'),
        (7, 'energy', 'valence'), (8, 'energy', 'tempo_bpm'), (9, 'energy', 'loudness_db'), (10, 'energy', 'popularity_score'),
        (11, 'energy', 'streaming_counts'), (12, 'valence', 'tempo_bpm'), (13, 'valence', 'loudness_db'),
        (14, 'valence', 'popularity_score'), (15, 'valence', 'streaming_counts'), (16, 'tempo_bpm', 'loudness_db'),
        (17, 'tempo_bpm', 'popularity_score'), (18, 'tempo_bpm', 'streaming_counts'), (19, 'loudness_db', 'popularity_score'),
        (20, 'loudness_db', 'streaming_counts'), (21, 'popularity_score', 'streaming_counts')) AS p(i, feature_a, feature_b)
), long AS (
    SELECT p.feature_a, p.feature_b,
        CASE p.feature_a WHEN 'danceability' THEN danceability WHEN 'energy' THEN energy WHEN 'valence' THEN valence
            WHEN 'tempo_bpm' THEN tempo_bpm WHEN 'loudness_db' THEN loudness_db ELSE popularity_score END AS x,
        CASE p.feature_b WHEN 'energy' THEN energy WHEN 'valence' THEN valence WHEN 'tempo_bpm' THEN tempo_bpm
            WHEN 'loudness_db' THEN loudness_db WHEN 'popularity_score' THEN popularity_score ELSE streaming_counts END AS y
    FROM f, pairs p
)
SELECT feature_a, feature_b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS pairs,
    CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
          AND var_samp(x) FILTER (WHERE y IS NOT NULL) > 0 AND var_samp(y) FILTER (WHERE x IS NOT NULL) > 0
         THEN corr(x, y) END AS correlation
FROM long GROUP BY feature_a, feature_b
