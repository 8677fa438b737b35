SELECT genre_name, count(*) AS total_movies, avg(budget) AS avg_budget,
       avg(revenue) AS avg_revenue, avg(profit) AS avg_profit, avg(roi) AS avg_roi
FROM {{ mart_movie_financials }} JOIN {{ genre_entries }} USING (movie_id)
GROUP BY ALL
