SELECT month(released) AS release_month, monthname(released) AS month_name_en,
       count(id) AS total_movies, avg(revenue) AS avg_revenue, avg(popularity) AS avg_popularity,
       avg(vote_average) AS avg_rating
FROM {{ dated_movies }}
GROUP BY ALL
