SELECT id AS movie_id, first(popularity ORDER BY line_no) AS popularity,
       first(original_title ORDER BY line_no) AS original_title, count(*) AS line_count, file_name
FROM {{ export_lines }} lines
WHERE lines.popularity >= 10 AND file_name = (SELECT max(file_name) FROM id_export_lines)
GROUP BY id, file_name
