-- with: warehouse_models
SELECT 'staged_row_count' AS check_name, (SELECT count(*) FROM staged) AS observed, CAST(100 AS BIGINT) AS expected_min,
    CAST(200000 AS BIGINT) AS expected_max, (SELECT count(*) FROM staged) BETWEEN 100 AND 200000 AS passed
UNION ALL
SELECT 'enriched_equals_deduplicated', (SELECT count(*) FROM enriched), (SELECT count(*) FROM dedup), (SELECT count(*) FROM dedup),
    (SELECT count(*) FROM enriched) = (SELECT count(*) FROM dedup)
