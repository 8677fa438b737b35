WITH films AS (
    SELECT file_name, id, max(coalesce(popularity, 0)) AS popularity FROM {{ export_lines }} GROUP BY ALL
),
steps AS (
    SELECT file_name AS later, lag(file_name) OVER (ORDER BY file_name) AS earlier
    FROM (SELECT DISTINCT file_name FROM id_export_lines)
    QUALIFY earlier IS NOT NULL
),
olds AS (SELECT later, id, popularity AS old_popularity FROM steps JOIN films ON file_name = earlier),
news AS (SELECT later, id, popularity AS new_popularity FROM steps JOIN films ON file_name = later)
SELECT later AS file_name, id AS movie_id,
       CASE WHEN old_popularity IS NULL THEN 'added'
            WHEN new_popularity IS NULL THEN 'removed'
            WHEN old_popularity < 10 AND new_popularity >= 10 THEN 'rose'
            WHEN old_popularity >= 10 AND new_popularity < 10 THEN 'fell' END AS change_type,
       old_popularity, new_popularity
FROM olds FULL JOIN news USING (later, id)
WHERE change_type IS NOT NULL
