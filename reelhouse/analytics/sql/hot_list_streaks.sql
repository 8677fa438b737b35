WITH days AS (
    SELECT list_name, id, snapshot_date, max(popularity) AS popularity,
           dense_rank() OVER (PARTITION BY list_name ORDER BY snapshot_date) AS step,
           max(snapshot_date) OVER (PARTITION BY list_name) AS last_day
    FROM {{ hot_entries }}
    GROUP BY list_name, id, snapshot_date
),
starts AS (
    SELECT *, lag(step) OVER (PARTITION BY list_name, id ORDER BY step) IS DISTINCT FROM step - 1 AS begins
    FROM days WHERE id IS NOT NULL
),
runs AS (SELECT *, sum(begins::INT) OVER (PARTITION BY list_name, id ORDER BY step) AS run FROM starts)
SELECT list_name, id AS movie_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
       count(*) AS days_listed, max(popularity) AS peak_popularity, end_date = max(last_day) AS ongoing
FROM runs
GROUP BY list_name, id, run
