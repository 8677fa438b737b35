SELECT movie_id, title, try_cast(popularity AS DECIMAL(38, 9)) AS popularity, genre_name, list_type
FROM {{ hot_entries }} JOIN {{ genre_entries }} ON id = movie_id
