-- The distinct English genre names of each film id.
SELECT DISTINCT movie_id, genre_name
FROM {{ stg_movie_genres }} JOIN {{ stg_genres }} USING (genre_id)
WHERE movie_id IS NOT NULL AND genre_name IS NOT NULL
