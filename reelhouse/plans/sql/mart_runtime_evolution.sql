SELECT decade, avg(runtime) AS avg_runtime_minutes, count(id) AS total_movies
FROM {{ dated_movies }}
WHERE runtime > 0
GROUP BY ALL
