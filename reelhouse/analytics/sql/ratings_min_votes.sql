WITH rated AS (SELECT * FROM {{ films }} WHERE vote_average IS NOT NULL),
members AS (
    SELECT 'month' AS breakdown, month(release_date) AS period_no, '' AS label, id FROM rated
    UNION SELECT 'decade_genre', decade, genre_name, id FROM rated JOIN {{ film_genres }} ON movie_id = id
    UNION SELECT 'director', 0, crew_name, movie_id FROM {{ stg_credits_crew }}
)
SELECT breakdown, period_no, label, count(*) FILTER (vote_count >= 100) AS rated_movies,
       avg(vote_average) FILTER (vote_count >= 100) AS avg_rating,
       count(*) AS all_movies, avg(vote_average) AS avg_rating_all
FROM members JOIN rated USING (id)
WHERE period_no IS NOT NULL AND label IS NOT NULL
GROUP BY ALL
HAVING rated_movies > 0
