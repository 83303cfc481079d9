-- with: warehouse_models
SELECT count(*) FILTER (WHERE passed) AS passing, count(*) FILTER (WHERE NOT passed) AS failing, count(*) AS total FROM scorecard
