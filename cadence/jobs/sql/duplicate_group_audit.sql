-- with: warehouse_models
, g AS (
    SELECT lower(trim(track_name, ' ')) AS a, lower(trim(artist_names_raw, ' ')) AS b, coalesce(lower(trim(album_name, ' ')), '') AS c,
        count(*) AS group_rows, count(DISTINCT track_id) AS distinct_track_ids,
        min(popularity_score) AS min_popularity, max(popularity_score) AS max_popularity
    FROM staged GROUP BY 1, 2, 3 HAVING count(*) >= 2
), k AS (
    SELECT lower(trim(track_name, ' ')) AS a, lower(trim(artist_names_raw, ' ')) AS b, coalesce(lower(trim(album_name, ' ')), '') AS c,
        track_id AS kept_track_id
    FROM dedup
)
SELECT k.kept_track_id, g.group_rows, g.distinct_track_ids, g.min_popularity, g.max_popularity
FROM g JOIN k ON g.a IS NOT DISTINCT FROM k.a AND g.b IS NOT DISTINCT FROM k.b AND g.c = k.c
