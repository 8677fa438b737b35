SELECT decade, count(id) AS total_movies, avg(budget) AS avg_budget, avg(revenue) AS avg_revenue
FROM {{ dated_movies }}
WHERE budget > 0
GROUP BY ALL
