-- with: warehouse_models
SELECT dimension,
    round(avg(CASE WHEN dimension = 'Timeliness' THEN 1 - least(metric_value / threshold_value, 1) ELSE metric_value END), 4) AS score,
    count(*) FILTER (WHERE passed) AS tests_passed, count(*) AS tests_total
FROM scorecard GROUP BY dimension
