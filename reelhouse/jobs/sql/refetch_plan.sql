WITH documents AS (
    SELECT 'movies' AS endpoint, id, load_date, landed_at FROM {{ movie_documents }}
    UNION ALL SELECT 'credits', id, load_date, landed_at FROM {{ credit_documents }}
),
wanted AS (
    SELECT movie_id, popularity, unnest(['movies', 'credits']) AS endpoint FROM {{ export_worklist }}
),
fetches AS (
    SELECT endpoint, id AS movie_id, max(load_date) AS last_fetched
    FROM documents WHERE landed_at < TIMESTAMP '2026-07-05' GROUP BY ALL
),
edits AS (
    SELECT id AS movie_id, max(changed_at) AS last_change
    FROM movie_changes WHERE received_at < TIMESTAMP '2026-07-05' GROUP BY ALL
)
SELECT movie_id, popularity, last_change, endpoint, last_fetched,
       if(last_fetched IS NULL, 'never_fetched', 'changed') AS reason
FROM wanted LEFT JOIN fetches USING (movie_id, endpoint) LEFT JOIN edits USING (movie_id)
WHERE last_fetched IS NULL OR last_change >= last_fetched
