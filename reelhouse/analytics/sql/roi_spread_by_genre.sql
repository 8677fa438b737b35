SELECT genre_name, count(*) AS total_movies,
       quantile_cont((revenue - budget) / budget, 0.25) AS roi_p25,
       quantile_cont((revenue - budget) / budget, 0.5) AS roi_median,
       quantile_cont((revenue - budget) / budget, 0.75) AS roi_p75,
       (sum(revenue) - sum(budget)) / sum(budget) AS pooled_roi,
       avg((revenue > budget)::INT) AS profitable_share
FROM {{ films }} JOIN {{ film_genres }} ON movie_id = id
WHERE budget > 0 AND revenue > 0
GROUP BY ALL
