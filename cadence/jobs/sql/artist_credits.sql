-- with: warehouse_models
SELECT * FROM credits
