-- with: warehouse_models
, s AS (
    SELECT count(*) AS n, count(track_name) AS tn, count(genre) AS g, count(country) AS c, count(DISTINCT track_id) AS u,
        count(*) FILTER (WHERE popularity_score BETWEEN 0 AND 100) AS p,
        count(*) FILTER (WHERE danceability BETWEEN 0 AND 1) AS d,
        count(*) FILTER (WHERE energy BETWEEN 0 AND 1) AS e
    FROM fct
), r AS (
    SELECT n, 'Completeness' AS dimension, 'total_rows' AS metric_name, CAST(n AS DOUBLE) AS metric_value, CAST(NULL AS DOUBLE) AS threshold_value FROM s
    UNION ALL SELECT n, 'Completeness', 'track_name_ratio', ((2 * tn * 10000 + n) // (2 * n)) / 10000.0, 0.95 FROM s
    UNION ALL SELECT n, 'Completeness', 'genre_ratio', ((2 * g * 10000 + n) // (2 * n)) / 10000.0, 0.95 FROM s
    UNION ALL SELECT n, 'Completeness', 'country_ratio', ((2 * c * 10000 + n) // (2 * n)) / 10000.0, 0.95 FROM s
    UNION ALL SELECT n, 'Uniqueness', 'total_records', CAST(n AS DOUBLE), NULL FROM s
    UNION ALL SELECT n, 'Uniqueness', 'unique_records', CAST(u AS DOUBLE), NULL FROM s
    UNION ALL SELECT n, 'Uniqueness', 'duplicate_ratio', ((2 * (n - u) * 1000000 + n) // (2 * n)) / 1000000.0, 0.01 FROM s
    UNION ALL SELECT n, 'Accuracy', 'popularity_valid_ratio', ((2 * p * 10000 + n) // (2 * n)) / 10000.0, 0.95 FROM s
    UNION ALL SELECT n, 'Accuracy', 'danceability_valid_ratio', ((2 * d * 10000 + n) // (2 * n)) / 10000.0, 0.95 FROM s
    UNION ALL SELECT n, 'Accuracy', 'energy_valid_ratio', ((2 * e * 10000 + n) // (2 * n)) / 10000.0, 0.95 FROM s
)
SELECT dimension, metric_name, metric_value, threshold_value,
    CASE WHEN threshold_value IS NULL THEN true
         WHEN metric_name = 'duplicate_ratio' THEN metric_value <= 0.01
         ELSE metric_value >= 0.95 END AS passed
FROM r WHERE n > 0
