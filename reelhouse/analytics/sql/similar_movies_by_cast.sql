WITH casts AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM {{ roles }} QUALIFY size >= 5
)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS shared_actors,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM casts a JOIN casts b ON a.actor_id = b.actor_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id, a.size, b.size
HAVING similarity >= 0.5
