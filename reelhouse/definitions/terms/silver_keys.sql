-- Size, null keys and repeated keys of the silver models.
WITH keys AS (
    SELECT 'stg_movies' AS model, movie_id AS key_value FROM {{ stg_movies }}
    UNION ALL SELECT 'stg_genres', genre_id FROM {{ stg_genres }}
    UNION ALL SELECT 'stg_movie_genres', movie_id FROM {{ stg_movie_genres }}
    UNION ALL SELECT 'stg_credits_cast', movie_id FROM {{ stg_credits_cast }}
    UNION ALL SELECT 'stg_credits_crew', movie_id FROM {{ stg_credits_crew }}
    UNION ALL SELECT 'stg_movie_companies', movie_id FROM {{ stg_movie_companies }}
    UNION ALL SELECT 'stg_movie_countries', movie_id FROM {{ stg_movie_countries }}
    UNION ALL SELECT 'stg_trending', movie_id FROM {{ stg_trending }}
    UNION ALL SELECT 'stg_popular', movie_id FROM {{ stg_popular }}
),
models AS (
    SELECT unnest([
        'stg_movies', 'stg_genres', 'stg_movie_genres', 'stg_credits_cast', 'stg_credits_crew',
        'stg_movie_companies', 'stg_movie_countries', 'stg_trending', 'stg_popular'
    ]) AS model
),
counts AS (SELECT model, key_value, count(*) AS n FROM keys GROUP BY ALL)
SELECT model,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (key_value IS NULL), 0)::BIGINT AS null_keys,
       CASE WHEN model IN ('stg_movies', 'stg_genres')
            THEN count(key_value) FILTER (n > 1) END AS repeated_keys
FROM models LEFT JOIN counts USING (model)
GROUP BY model
