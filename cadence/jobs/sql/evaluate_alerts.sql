-- with: warehouse_models
-- with-file: failure_summary
, s AS (
    SELECT count(*) AS n, count(track_name) AS tn, count(genre) AS g, count(country) AS c, count(DISTINCT track_id) AS u,
        count(*) FILTER (WHERE popularity_score BETWEEN 0 AND 100) AS p,
        count(*) FILTER (WHERE danceability BETWEEN 0 AND 1) AS d,
        count(*) FILTER (WHERE energy BETWEEN 0 AND 1) AS e,
        max(_processed_at) AS latest
    FROM fct
), mm AS (
    SELECT 'track_name_ratio' AS metric_name, ((2 * tn * 10000 + n) // (2 * n)) / 10000.0 AS metric_value FROM s WHERE n > 0
    UNION ALL SELECT 'genre_ratio', ((2 * g * 10000 + n) // (2 * n)) / 10000.0 FROM s WHERE n > 0
    UNION ALL SELECT 'country_ratio', ((2 * c * 10000 + n) // (2 * n)) / 10000.0 FROM s WHERE n > 0
    UNION ALL SELECT 'duplicate_ratio', ((2 * (n - u) * 1000000 + n) // (2 * n)) / 1000000.0 FROM s WHERE n > 0
    UNION ALL SELECT 'popularity_valid_ratio', ((2 * p * 10000 + n) // (2 * n)) / 10000.0 FROM s WHERE n > 0
    UNION ALL SELECT 'danceability_valid_ratio', ((2 * d * 10000 + n) // (2 * n)) / 10000.0 FROM s WHERE n > 0
    UNION ALL SELECT 'energy_valid_ratio', ((2 * e * 10000 + n) // (2 * n)) / 10000.0 FROM s WHERE n > 0
), sla AS (
    SELECT coalesce(round(epoch_us(TIMESTAMP '2027-01-07 00:00:00' - latest) / 3600000000.0, 2), 999.0) AS hours FROM s
)
SELECT 'CHECK' AS alert_type, check_id AS subject, CAST(failed_records AS DOUBLE) AS value, severity FROM results
UNION ALL
SELECT 'SLA', 'sla', hours, 'error' FROM sla WHERE hours > 24
UNION ALL
SELECT CASE WHEN metric_name = 'duplicate_ratio' THEN 'HIGH' ELSE 'LOW' END, metric_name, metric_value, 'warn'
FROM mm
WHERE (metric_name = 'duplicate_ratio' AND metric_value > 0.10) OR (metric_name <> 'duplicate_ratio' AND metric_value < 0.90)
