SELECT 'stg_movies' AS model, 'movie_id' AS column_name, id AS key_value, count(*) AS occurrences
FROM raw_movies GROUP BY id HAVING count(id) > 1
UNION ALL
SELECT 'stg_genres', 'genre_id', id, count(*) FROM raw_genres GROUP BY id HAVING count(id) > 1
