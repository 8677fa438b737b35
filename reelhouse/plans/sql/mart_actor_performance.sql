SELECT actor_name, gender, count(*) AS total_movies,
       count(*) FILTER (vote_average >= 7.5) AS highly_rated_movies,
       count(*) FILTER (
           popularity >= 50 AND {{ valid_release_date }} >= DATE '2021-07-04'
       ) AS popular_recent_movies
FROM {{ stg_credits_cast }} JOIN raw_movies ON id = movie_id AND vote_count > 100
GROUP BY ALL
HAVING total_movies >= 3
