-- The gate over the catalog checks: checks, passed, warned, errored and the verdict.
-- The per-check results are those of the catalog evaluation.
-- with-file: run_raw_checks
SELECT count(*) AS checks, count(*) FILTER (WHERE status = 'pass') AS passed,
    count(*) FILTER (WHERE status = 'warn') AS warned, count(*) FILTER (WHERE status = 'error') AS errored,
    CASE WHEN count(*) FILTER (WHERE status = 'error') > 0 THEN 'fail' ELSE 'pass' END AS gate
FROM results
