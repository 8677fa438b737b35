SELECT 'raw_movie_ids' AS bronze_table, file_name, id, original_title AS name, popularity
FROM {{ export_lines }}
UNION ALL
SELECT 'raw_genres', NULL, id, name, NULL FROM {{ newest_genres }}
