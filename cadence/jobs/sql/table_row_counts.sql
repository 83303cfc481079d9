-- with: warehouse_models
SELECT * FROM (
    SELECT 'fct_tracks' AS table_name, (SELECT count(*) FROM fct) AS row_count
    UNION ALL SELECT 'dim_artists', (SELECT count(*) FROM profile)
    UNION ALL SELECT 'dim_genres', (SELECT count(*) FROM dim_genres)
    UNION ALL SELECT 'dim_countries', (SELECT count(DISTINCT country) FROM enriched)
    UNION ALL SELECT 'dim_labels', (SELECT count(DISTINCT record_label) FROM enriched WHERE record_label <> '')
) ORDER BY row_count DESC, table_name
