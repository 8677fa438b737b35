-- The usable credit files, parsed.
SELECT load_date, landed_at, film.id, film."cast" AS cast_members, film.crew AS crew_members
FROM (
    SELECT *, from_json({{ body_object }}, '{
        "id": "BIGINT",
        "cast": [{"id": "BIGINT", "name": "VARCHAR", "gender": "INTEGER", "character": "VARCHAR"}],
        "crew": [{"id": "BIGINT", "name": "VARCHAR", "gender": "INTEGER", "job": "VARCHAR"}]
    }') AS film
    FROM credit_files
)
WHERE film.id = file_id
