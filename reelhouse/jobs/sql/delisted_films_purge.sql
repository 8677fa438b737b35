WITH latest AS (SELECT DISTINCT file_name FROM id_export_lines ORDER BY file_name DESC LIMIT 2),
delisted AS (
    SELECT id FROM {{ export_lines }}
    EXCEPT SELECT id FROM {{ export_lines }} SEMI JOIN latest USING (file_name)
),
stored AS (
    SELECT 'raw_movies' AS table_name, id FROM raw_movies
    UNION ALL SELECT 'raw_credits', id FROM raw_credits
    UNION ALL SELECT 'raw_' || list_name, id FROM {{ hot_entries }}
)
SELECT table_name, stored.id AS movie_id, count(*) - count(delisted.id) AS kept_rows,
       count(delisted.id) AS archived_rows
FROM stored LEFT JOIN delisted ON stored.id = delisted.id
GROUP BY ALL
