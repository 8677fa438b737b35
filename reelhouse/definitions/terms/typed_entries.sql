-- The rows of the three hot lists, typed.
SELECT list_name, id AS movie_id, title, try_cast(popularity AS DECIMAL(38, 9)) AS popularity,
       try_cast(vote_average AS DECIMAL(38, 9)) AS vote_average, vote_count,
       {{ valid_release_date }} AS release_date
FROM {{ hot_entries }}
