SELECT company_name, count(*) AS total_movies, sum(revenue) AS total_revenue, avg(roi) AS avg_roi
FROM {{ mart_movie_financials }} JOIN {{ stg_movie_companies }} USING (movie_id)
GROUP BY ALL
HAVING total_movies >= 5
