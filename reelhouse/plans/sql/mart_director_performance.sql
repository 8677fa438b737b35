SELECT crew_name AS director_name, count(*) AS total_movies, avg(vote_average) AS avg_rating,
       sum(paying.revenue) AS total_box_office, avg(roi) AS avg_roi
FROM {{ mart_movie_financials }} paying
JOIN {{ stg_credits_crew }} USING (movie_id)
JOIN raw_movies ON id = movie_id
GROUP BY ALL
HAVING total_movies >= 3
