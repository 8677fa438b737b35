-- Who plays in what.
SELECT DISTINCT movie_id, actor_id
FROM {{ stg_credits_cast }}
WHERE movie_id IS NOT NULL AND actor_id IS NOT NULL
