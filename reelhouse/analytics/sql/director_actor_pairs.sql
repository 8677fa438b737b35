WITH directed AS (
    SELECT *, count(*) OVER (PARTITION BY director_id) AS director_movies
    FROM {{ directing }} JOIN {{ films }} ON id = movie_id
)
SELECT director_id, actor_id, count(*) AS shared_movies,
       sum(greatest(revenue, 0))::DECIMAL(38, 9) AS total_box_office,
       avg(vote_average) FILTER (vote_count >= 100) AS avg_rating,
       count(*) / max(director_movies) AS director_share
FROM directed JOIN {{ roles }} USING (movie_id)
WHERE actor_id <> director_id
GROUP BY ALL
HAVING shared_movies >= 3
