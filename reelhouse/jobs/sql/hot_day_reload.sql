WITH before AS (SELECT list_name, snapshot_date, id, popularity FROM {{ hot_entries }}),
fresh AS (SELECT list_name, snapshot_date, id, popularity FROM {{ daily_hot_load }}),
stored AS (
    SELECT *, 'kept' AS outcome FROM before ANTI JOIN fresh USING (list_name, snapshot_date)
    UNION ALL SELECT *, 'replaced' FROM fresh SEMI JOIN before USING (list_name, snapshot_date)
    UNION ALL SELECT *, 'added' FROM fresh ANTI JOIN before USING (list_name, snapshot_date)
)
SELECT list_name, snapshot_date, outcome, count(*) AS row_count,
       count(DISTINCT id) AS distinct_movies, sum(popularity) AS popularity_sum
FROM stored
GROUP BY ALL
