SELECT table_name, release_date AS raw_value,
       CASE WHEN release_date = '' THEN 'empty'
            WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'impossible'
            ELSE 'format' END AS reason,
       count(*) AS row_count, count(DISTINCT id) AS movie_count
FROM (
    SELECT 'raw_movies' AS table_name, id, release_date FROM raw_movies
    UNION ALL SELECT 'raw_' || list_name, id, release_date FROM {{ hot_entries }}
)
WHERE release_date IS NOT NULL AND {{ valid_release_date }} IS NULL
GROUP BY ALL
