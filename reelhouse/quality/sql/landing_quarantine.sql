WITH files AS (
    SELECT 'movies' AS endpoint, * FROM movie_files UNION ALL SELECT 'credits', * FROM credit_files
),
parsed AS (SELECT *, {{ body_object }} AS document, (document ->> 'id')::BIGINT AS id FROM files)
SELECT endpoint, load_date, file_id,
       CASE WHEN regexp_full_match(body, ' *') THEN 'empty'
            WHEN document IS NULL THEN 'malformed'
            WHEN id IS NULL THEN 'no_id'
            ELSE 'wrong_id' END AS reason,
       id AS body_id
FROM parsed
WHERE id IS DISTINCT FROM file_id
