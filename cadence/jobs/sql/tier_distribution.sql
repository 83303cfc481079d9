-- with: warehouse_models
SELECT popularity_tier, count(*) AS track_count, count(*) / (SELECT count(*) FROM fct) AS share
FROM fct GROUP BY popularity_tier ORDER BY track_count DESC, popularity_tier
