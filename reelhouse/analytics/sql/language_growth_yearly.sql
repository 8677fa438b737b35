WITH years AS {{ mart_country_performance }}
SELECT now.country_name, now.release_year, now.non_us_pt_movies,
       coalesce(before.non_us_pt_movies, 0) AS previous_movies,
       now.non_us_pt_movies - previous_movies AS increase,
       increase / nullif(previous_movies, 0) AS growth_rate
FROM years now
LEFT JOIN years before
    ON before.country_name IS NOT DISTINCT FROM now.country_name
   AND before.release_year = now.release_year - 1
