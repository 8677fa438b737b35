WITH entries AS {{ hot_entries }},
days AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
           AS snapshot_date
    FROM entries
),
lists AS (SELECT unnest(['trending', 'popular', 'now_playing']) AS list_name)
SELECT list_name, snapshot_date, count(loaded_at) AS row_count, count(DISTINCT id) AS distinct_movies,
       row_count - count(DISTINCT (id, title, popularity, vote_average, vote_count, release_date))
                   FILTER (loaded_at IS NOT NULL) AS repeated_rows,
       count(*) FILTER (loaded_at::DATE > snapshot_date) AS late_rows,
       max(loaded_at) AS last_loaded_at, row_count = 0 AS is_missing
FROM (FROM lists, days) LEFT JOIN entries USING (list_name, snapshot_date)
GROUP BY list_name, snapshot_date
