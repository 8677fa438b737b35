-- The export lines that name a film.
SELECT file_name, line_no, film.*
FROM (
    SELECT *, from_json(
        {{ body_object }}, '{"id": "BIGINT", "original_title": "VARCHAR", "popularity": "DOUBLE"}'
    ) AS film
    FROM (SELECT file_name, line_no, line_text AS body FROM id_export_lines)
)
WHERE film.id IS NOT NULL
