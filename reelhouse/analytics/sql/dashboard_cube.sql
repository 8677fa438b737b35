WITH dated AS (SELECT * FROM {{ films }} WHERE decade IS NOT NULL),
decades AS (SELECT id, decade FROM dated UNION SELECT id, NULL FROM dated),
genres AS (SELECT movie_id AS id, genre_name FROM {{ film_genres }} UNION SELECT id, NULL FROM dated),
countries AS (
    SELECT movie_id AS id, country_iso FROM {{ stg_movie_countries }} UNION SELECT id, NULL FROM dated
)
SELECT decades.decade, genre_name, country_iso, count(*) AS total_movies,
       sum(greatest(budget, 0))::DECIMAL(38, 9) AS total_budget,
       sum(greatest(revenue, 0))::DECIMAL(38, 9) AS total_revenue,
       avg(vote_average) FILTER (vote_count >= 100) AS avg_rating
FROM dated JOIN decades USING (id) JOIN genres USING (id) JOIN countries USING (id)
GROUP BY ALL
