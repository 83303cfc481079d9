SELECT genre_name, genre_category FROM genre_seed
