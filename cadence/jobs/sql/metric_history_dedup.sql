SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, metric_name ORDER BY created_at DESC NULLS LAST, id DESC) AS rn
    FROM metric_log
) WHERE rn = 1
