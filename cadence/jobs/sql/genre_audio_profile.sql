-- with: warehouse_models
SELECT genre, count(*) AS track_count,
    sign(sum(danceability)) * ((2 * abs(CAST(sum(danceability) * 10000 AS HUGEINT)) * 1000 + count(danceability) * 10000) // (2 * nullif(count(danceability), 0) * 10000)) / 1000.0 AS avg_danceability,
    sign(sum(energy)) * ((2 * abs(CAST(sum(energy) * 10000 AS HUGEINT)) * 1000 + count(energy) * 10000) // (2 * nullif(count(energy), 0) * 10000)) / 1000.0 AS avg_energy,
    sign(sum(valence)) * ((2 * abs(CAST(sum(valence) * 10000 AS HUGEINT)) * 1000 + count(valence) * 10000) // (2 * nullif(count(valence), 0) * 10000)) / 1000.0 AS avg_valence,
    sign(sum(tempo_bpm)) * ((2 * abs(CAST(sum(tempo_bpm) * 100 AS HUGEINT)) * 10 + count(tempo_bpm) * 100) // (2 * nullif(count(tempo_bpm), 0) * 100)) / 10.0 AS avg_tempo
FROM fct GROUP BY genre ORDER BY avg(danceability) DESC NULLS LAST, genre ASC NULLS LAST LIMIT 10
