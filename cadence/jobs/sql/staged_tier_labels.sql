-- with: warehouse_models
SELECT track_id, popularity_tier, tempo_category, energy_category FROM staged
