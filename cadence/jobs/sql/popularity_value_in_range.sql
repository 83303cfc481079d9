SELECT popularity AS tested_value, CAST(0 AS BIGINT) AS min_bound, CAST(100 AS BIGINT) AS max_bound,
    CASE WHEN popularity IS NULL THEN 'NULL_VALUE' WHEN popularity < 0 THEN 'BELOW_MIN' ELSE 'ABOVE_MAX' END AS failure_reason,
    track_id
FROM tracks_raw WHERE popularity IS NULL OR popularity < 0 OR popularity > 100
