SELECT * FROM tracks_raw
