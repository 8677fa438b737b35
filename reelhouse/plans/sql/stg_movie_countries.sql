SELECT id AS movie_id, entry.iso_3166_1 AS country_iso, entry.name AS country_name
FROM (SELECT id, unnest(production_countries) AS entry FROM raw_movies)
