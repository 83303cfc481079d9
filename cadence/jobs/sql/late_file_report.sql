WITH f AS (
    SELECT _source_file, max(_loaded_at) AS loaded_at, count(*) AS rows,
        try_cast(regexp_extract(_source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS file_date
    FROM tracks_raw GROUP BY _source_file
)
SELECT _source_file, file_date, loaded_at,
    CAST(date_diff('day', file_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS delay_days, rows
FROM f WHERE loaded_at IS NOT NULL AND CAST(timezone('UTC', loaded_at) AS DATE) > file_date
