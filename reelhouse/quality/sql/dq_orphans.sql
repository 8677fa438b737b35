SELECT check_name, id AS missing_id, count(*) AS row_count
FROM (
    SELECT list_name || '_without_movie' AS check_name, id
    FROM {{ hot_entries }} ANTI JOIN raw_movies USING (id)
    UNION ALL SELECT 'credits_without_movie', id FROM raw_credits ANTI JOIN raw_movies USING (id)
    UNION ALL SELECT 'movie_without_credits', id FROM raw_movies ANTI JOIN raw_credits USING (id)
    UNION ALL
    SELECT 'unknown_genre', genre_id FROM {{ stg_movie_genres }} ANTI JOIN raw_genres ON id = genre_id
)
WHERE id IS NOT NULL
GROUP BY ALL
