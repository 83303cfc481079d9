-- with: warehouse_models
SELECT track_id, streaming_percentile FROM enriched
