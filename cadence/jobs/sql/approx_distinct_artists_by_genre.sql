-- Exact distinct counts; the job's estimates must lie within 5 percent of these.
SELECT genre, count(*) AS track_rows, count(DISTINCT artist_name) AS approx_artists
FROM tracks_raw WHERE genre IS NOT NULL GROUP BY genre
