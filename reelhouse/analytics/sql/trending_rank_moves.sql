WITH ranks AS (
    SELECT snapshot_date, id AS movie_id, max(popularity) AS popularity,
           row_number() OVER (PARTITION BY snapshot_date ORDER BY max(popularity) DESC, id) AS day_rank,
           dense_rank() OVER (ORDER BY snapshot_date) AS step,
           min(snapshot_date) OVER (PARTITION BY id) AS first_date
    FROM raw_trending
    WHERE id IS NOT NULL AND popularity IS NOT NULL
    GROUP BY snapshot_date, id
)
SELECT today.snapshot_date, today.movie_id, today.popularity, today.day_rank,
       before.day_rank AS previous_rank, before.day_rank - today.day_rank AS places_gained,
       CASE WHEN today.snapshot_date = today.first_date THEN 'new'
            WHEN previous_rank IS NULL THEN 'returned'
            WHEN places_gained > 0 THEN 'up'
            WHEN places_gained < 0 THEN 'down'
            ELSE 'same' END AS movement
FROM ranks today LEFT JOIN ranks before ON before.movie_id = today.movie_id AND before.step = today.step - 1
