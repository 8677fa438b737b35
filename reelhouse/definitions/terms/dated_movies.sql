-- The film rows with a valid release date, repeats included.
SELECT *, {{ valid_release_date }} AS released, year(released) // 10 * 10 AS decade
FROM raw_movies
WHERE released IS NOT NULL
