WITH d AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, metric_name ORDER BY created_at DESC NULLS LAST, id DESC) AS rn
        FROM metric_log
    ) WHERE rn = 1
)
SELECT metric_name, CAST(timezone('UTC', run_timestamp) AS DATE) AS day, count(*) AS runs, avg(metric_value) AS mean_value,
    min(metric_value) AS min_value, max(metric_value) AS max_value,
    count(*) FILTER (WHERE passed) / count(*) AS pass_share
FROM d WHERE run_timestamp IS NOT NULL GROUP BY 1, 2
