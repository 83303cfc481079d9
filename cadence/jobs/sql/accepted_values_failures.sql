SELECT 'explicit' AS column_name, CAST(explicit AS VARCHAR) AS value, count(*) AS n_records
FROM tracks_raw WHERE explicit IS NOT NULL AND CAST(explicit AS VARCHAR) NOT IN ('0', '1') GROUP BY 2
UNION ALL
SELECT 'mode', CAST("mode" AS VARCHAR), count(*)
FROM tracks_raw WHERE "mode" IS NOT NULL AND CAST("mode" AS VARCHAR) NOT IN ('0', '1') GROUP BY 2
