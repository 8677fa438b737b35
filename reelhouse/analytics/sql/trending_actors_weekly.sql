WITH weeks AS (
    SELECT date_trunc('week', snapshot_date)::DATE AS week_start, actor_id,
           count(DISTINCT (id, snapshot_date)) AS film_days, count(*) AS list_entries,
           count(DISTINCT id) AS movie_count
    FROM raw_trending JOIN {{ roles }} ON movie_id = id
    GROUP BY ALL
)
SELECT week_start, actor_id,
       row_number() OVER (
           PARTITION BY week_start ORDER BY film_days DESC, list_entries DESC, actor_id
       ) AS week_rank,
       film_days, list_entries, movie_count
FROM weeks
QUALIFY week_rank <= 100
