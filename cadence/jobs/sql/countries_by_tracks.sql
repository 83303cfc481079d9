-- with: warehouse_models
, c AS (SELECT country AS country_code, count(*) AS track_count, CAST(sum(streaming_counts) AS BIGINT) AS total_streams
        FROM enriched WHERE country IS NOT NULL GROUP BY country)
SELECT c.country_code, coalesce(s.country_name, c.country_code) AS country_name, s.region, c.track_count, c.total_streams,
    CASE WHEN c.track_count >= 5000 THEN 'Major Market' WHEN c.track_count >= 1000 THEN 'Established Market'
         WHEN c.track_count >= 100 THEN 'Growing Market' ELSE 'Emerging Market' END AS market_tier
FROM c LEFT JOIN country_seed s ON s.country_code = c.country_code
ORDER BY c.track_count DESC, c.country_code
