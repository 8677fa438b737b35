-- The entries of the newest genre answer that is a JSON object.
SELECT genre.id, genre.name
FROM (
    SELECT unnest(from_json(answer, '{"genres": [{"id": "BIGINT", "name": "VARCHAR"}]}').genres) AS genre
    FROM (
        SELECT {{ body_object }} AS answer FROM genre_responses
        WHERE answer IS NOT NULL ORDER BY fetched_at DESC LIMIT 1
    )
)
