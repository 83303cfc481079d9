-- Stored failures per row-level catalog check, from the catalog evaluation's counts.
-- with-file: run_raw_checks
SELECT check_id, failures AS failed_records, severity,
    CASE check_type WHEN 'not_null' THEN 'NULL Check' WHEN 'unique' THEN 'Uniqueness'
        WHEN 'accepted_values' THEN 'Valid Values' WHEN 'relationship' THEN 'FK Reference'
        WHEN 'between' THEN 'Expectation' WHEN 'length_between' THEN 'Expectation' ELSE 'Other' END AS test_type,
    CASE WHEN failures >= 10 THEN 'red' ELSE 'yellow' END AS band
FROM results
WHERE check_type IN ('not_null', 'between', 'length_between', 'accepted_values') AND failures > 0
ORDER BY CASE WHEN severity = 'error' THEN 0 ELSE 1 END, failures DESC, check_id
