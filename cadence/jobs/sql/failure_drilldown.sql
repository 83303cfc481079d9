SELECT track_id, track_name, popularity, energy
FROM tracks_raw
WHERE energy < 0 OR energy > 1
ORDER BY popularity DESC NULLS LAST, track_id ASC NULLS LAST
LIMIT 20
