SELECT id AS movie_id, title, original_title, original_language,
       {{ valid_release_date }} AS release_date,
       budget::DECIMAL(38, 9) AS budget, revenue::DECIMAL(38, 9) AS revenue, runtime,
       try_cast(vote_average AS DECIMAL(38, 9)) AS vote_average, vote_count,
       try_cast(popularity AS DECIMAL(38, 9)) AS popularity, status
FROM raw_movies
