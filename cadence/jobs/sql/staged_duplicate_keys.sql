-- with: warehouse_models
SELECT track_id, count(*) AS n_records FROM staged WHERE track_id IS NOT NULL GROUP BY track_id HAVING count(*) > 1
