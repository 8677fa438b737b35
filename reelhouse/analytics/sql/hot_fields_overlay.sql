SELECT id AS movie_id, cold.title, budget, revenue,
       coalesce(hot.popularity, cold.popularity) AS popularity,
       coalesce(hot.vote_average, cold.vote_average) AS vote_average,
       coalesce(hot.vote_count, cold.vote_count) AS vote_count,
       snapshot_date AS hot_date
FROM raw_movies cold LEFT JOIN {{ newest_entries }} hot USING (id)
