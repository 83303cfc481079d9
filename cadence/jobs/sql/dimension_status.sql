-- with: warehouse_models
SELECT dimension, avg(metric_value) AS mean_value,
    CASE WHEN avg(metric_value) IS NULL THEN NULL
         WHEN dimension IN ('Completeness', 'Consistency') THEN CASE WHEN avg(metric_value) >= 0.95 THEN 'green' WHEN avg(metric_value) >= 0.90 THEN 'yellow' ELSE 'red' END
         WHEN dimension IN ('Accuracy', 'Validity') THEN CASE WHEN avg(metric_value) >= 0.99 THEN 'green' WHEN avg(metric_value) >= 0.95 THEN 'yellow' ELSE 'red' END
         WHEN dimension = 'Uniqueness' THEN CASE WHEN avg(metric_value) >= 1.0 THEN 'green' WHEN avg(metric_value) >= 0.99 THEN 'yellow' ELSE 'red' END
         ELSE CASE WHEN avg(metric_value) >= 48 THEN 'red' WHEN avg(metric_value) >= 24 THEN 'yellow' ELSE 'green' END END AS band
FROM scorecard GROUP BY dimension
