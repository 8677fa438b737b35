SELECT coalesce(m.file_id, c.file_id) AS movie_id, coalesce(m.load_date, c.load_date) AS load_date,
       CASE WHEN c.file_id IS NULL THEN 'details_only'
            WHEN m.file_id IS NULL THEN 'credits_only'
            ELSE 'paired' END AS outcome,
       m.landed_at AS details_at, c.landed_at AS credits_at
FROM movie_files m
FULL JOIN credit_files c
    ON m.file_id = c.file_id AND m.load_date = c.load_date
   AND c.landed_at BETWEEN m.landed_at - INTERVAL 1 HOUR AND m.landed_at + INTERVAL 1 HOUR
