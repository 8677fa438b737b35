SELECT year(released) AS release_year, country_name, count(*) AS total_movies,
       count(*) FILTER (original_language <> 'en' AND original_language <> 'pt') AS non_us_pt_movies
FROM {{ dated_movies }} JOIN {{ stg_movie_countries }} ON id = movie_id
GROUP BY ALL
