-- The films whose id occurs once.
SELECT * REPLACE ({{ valid_release_date }} AS release_date),
       year({{ valid_release_date }}) // 10 * 10 AS decade
FROM raw_movies
WHERE id IN (SELECT id FROM raw_movies GROUP BY id HAVING count(*) = 1)
