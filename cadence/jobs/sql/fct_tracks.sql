-- with: warehouse_models
SELECT track_sk, track_id, genre_sk, country_sk, label_sk, release_date_sk, track_name, artists, genre, country,
    record_label, release_year, release_month, popularity_score, streaming_counts, updated_at
FROM fct
