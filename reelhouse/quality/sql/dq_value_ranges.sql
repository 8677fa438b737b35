WITH measured AS (
    SELECT 'raw_movies' AS table_name, 'vote_average' AS column_name, id, vote_average AS bad_value
    FROM raw_movies
    UNION ALL SELECT 'raw_movies', 'budget', id, budget FROM raw_movies
    UNION ALL SELECT 'raw_movies', 'revenue', id, revenue FROM raw_movies
    UNION ALL SELECT 'raw_' || list_name, 'vote_average', id, vote_average FROM {{ hot_entries }}
)
SELECT table_name, column_name, id AS movie_id, bad_value, if(bad_value < 0, 'below', 'above') AS side
FROM measured
WHERE bad_value < 0 OR (column_name = 'vote_average' AND bad_value > 10)
