WITH days AS (
    SELECT id AS movie_id, snapshot_date, max(popularity) AS popularity, max(vote_count) AS vote_count
    FROM {{ hot_entries }}
    WHERE id IS NOT NULL AND popularity IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER week AS prior_days, avg(popularity) OVER week AS prior_mean,
       popularity / nullif(prior_mean, 0) AS momentum,
       vote_count - lag(vote_count IGNORE NULLS) OVER film AS votes_gained
FROM days
WINDOW film AS (PARTITION BY movie_id ORDER BY snapshot_date),
       week AS (film RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
