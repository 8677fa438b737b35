SELECT id AS movie_id, entry.iso_639_1 AS language_iso, entry.name AS language_name
FROM (SELECT id, unnest(spoken_languages) AS entry FROM raw_movies)
