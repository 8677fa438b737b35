-- Every genre entry of a film that the genre list knows, repeats included.
SELECT movie_id, genre_name FROM {{ stg_movie_genres }} JOIN {{ stg_genres }} USING (genre_id)
