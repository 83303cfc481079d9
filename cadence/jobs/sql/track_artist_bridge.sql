-- with: warehouse_models
SELECT md5(track_id) AS track_sk, md5(artist) AS artist_sk, count(*) OVER (PARTITION BY track_id) AS credited_artists,
    streams / count(*) OVER (PARTITION BY track_id) AS stream_share
FROM (SELECT track_id, lower(artist_name) AS artist, any_value(streaming_counts) AS streams FROM credits GROUP BY ALL)
