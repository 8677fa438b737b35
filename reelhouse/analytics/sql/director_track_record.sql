WITH directed AS (
    SELECT * FROM {{ directing }} JOIN {{ films }} ON id = movie_id WHERE release_date IS NOT NULL
)
SELECT f.director_id, f.movie_id, f.release_date, count(p.id) AS prior_movies,
       f.release_date - max(p.release_date) AS days_since_last,
       avg(p.vote_average) FILTER (p.vote_count >= 100) AS prior_avg_rating,
       avg((p.revenue - p.budget) / p.budget) FILTER (p.budget > 0 AND p.revenue > 0) AS prior_avg_roi
FROM directed f LEFT JOIN directed p ON p.director_id = f.director_id AND p.release_date < f.release_date
GROUP BY f.director_id, f.movie_id, f.release_date
