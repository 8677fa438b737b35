WITH verdicts AS (
    SELECT endpoint, file_id AS movie_id, if(reason IS NULL, 'ok', 'unusable') AS state
    FROM (SELECT 'movies' AS endpoint, * FROM movie_files UNION ALL SELECT 'credits', * FROM credit_files)
    LEFT JOIN {{ landing_quarantine }} USING (endpoint, load_date, file_id)
    WHERE load_date = DATE '2026-07-01'
)
SELECT w.movie_id, coalesce(m.state, 'missing') AS details_state,
       coalesce(c.state, 'missing') AS credits_state,
       (details_state = 'ok') <> (credits_state = 'ok') AS half_loaded
FROM {{ export_worklist }} w
LEFT JOIN verdicts m ON m.movie_id = w.movie_id AND m.endpoint = 'movies'
LEFT JOIN verdicts c ON c.movie_id = w.movie_id AND c.endpoint = 'credits'
WHERE details_state <> 'ok' OR credits_state <> 'ok'
