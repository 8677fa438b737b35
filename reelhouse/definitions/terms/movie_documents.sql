-- The usable film files, parsed.
SELECT load_date, landed_at, body, film.*
FROM (
    SELECT *, from_json({{ body_object }}, '{
        "id": "BIGINT", "title": "VARCHAR", "original_title": "VARCHAR",
        "original_language": "VARCHAR", "release_date": "VARCHAR", "budget": "BIGINT",
        "revenue": "BIGINT", "runtime": "BIGINT", "vote_average": "DOUBLE", "vote_count": "BIGINT",
        "popularity": "DOUBLE", "status": "VARCHAR",
        "genres": [{"id": "BIGINT", "name": "VARCHAR"}],
        "production_companies": [{"id": "BIGINT", "name": "VARCHAR", "origin_country": "VARCHAR"}],
        "production_countries": [{"iso_3166_1": "VARCHAR", "name": "VARCHAR"}],
        "spoken_languages": [{"iso_639_1": "VARCHAR", "name": "VARCHAR"}],
        "overview": "VARCHAR"
    }') AS film
    FROM movie_files
)
WHERE film.id = file_id
