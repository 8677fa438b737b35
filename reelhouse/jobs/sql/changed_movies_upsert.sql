WITH refetched AS (
    SELECT * EXCLUDE (load_date, landed_at, body) FROM {{ movie_documents }}
    WHERE load_date = DATE '2026-07-01'
      AND id IN (SELECT id FROM movie_changes WHERE strftime(changed_at, '%Y-%m') = '2026-06')
),
stored AS (
    SELECT *, 'kept' AS outcome FROM raw_movies ANTI JOIN refetched USING (id)
    UNION ALL SELECT *, 'updated' FROM refetched SEMI JOIN raw_movies USING (id)
    UNION ALL SELECT *, 'inserted' FROM refetched ANTI JOIN raw_movies USING (id)
)
SELECT id, title, release_date, budget, revenue, runtime, vote_count, popularity,
       coalesce(len(genres), 0) AS genre_count, outcome
FROM stored
