WITH names AS (
    SELECT DISTINCT ON (actor_id) actor_id, actor_name
    FROM {{ stg_credits_cast }} SEMI JOIN {{ films }} ON id = movie_id
    WHERE actor_name IS NOT NULL
    GROUP BY actor_id, actor_name
    ORDER BY actor_id, count(*) DESC, actor_name
)
SELECT actor_id, actor_name, count(*) AS total_movies,
       count(*) FILTER (vote_count > 100 AND vote_average >= 7.5) AS highly_rated_movies,
       min(release_date) AS first_release, max(release_date) AS last_release,
       sum(greatest(revenue, 0))::DECIMAL(38, 9) AS total_box_office
FROM {{ roles }} JOIN {{ films }} ON id = movie_id LEFT JOIN names USING (actor_id)
GROUP BY ALL
