SELECT id AS movie_id, entry.id AS company_id, entry.name AS company_name, entry.origin_country
FROM (SELECT id, unnest(production_companies) AS entry FROM raw_movies)
