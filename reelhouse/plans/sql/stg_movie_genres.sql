SELECT id AS movie_id, unnest(genres).id AS genre_id FROM raw_movies
