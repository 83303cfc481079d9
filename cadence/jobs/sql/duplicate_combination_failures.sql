SELECT track_name, artist_name, album_name, count(*) AS n_records
FROM tracks_raw GROUP BY track_name, artist_name, album_name HAVING count(*) > 1
