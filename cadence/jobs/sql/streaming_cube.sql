-- with: warehouse_models
SELECT genre, country, release_year, count(*) AS track_count, count(DISTINCT artists) AS artist_count,
    sum(streaming_counts) AS total_streams, avg(popularity_score) AS avg_popularity
FROM fct WHERE genre IS NOT NULL AND country IS NOT NULL AND release_year IS NOT NULL
GROUP BY CUBE (genre, country, release_year)
