-- with: warehouse_models
SELECT dimension, metric_name, metric_value, threshold_value,
    CASE WHEN passed THEN 'PASS' WHEN NOT passed THEN 'FAIL' END AS status
FROM scorecard ORDER BY CASE WHEN passed = false THEN 0 ELSE 1 END, dimension, metric_name
