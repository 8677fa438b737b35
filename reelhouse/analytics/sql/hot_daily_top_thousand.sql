SELECT snapshot_date, id AS movie_id,
       row_number() OVER (PARTITION BY snapshot_date ORDER BY max(popularity) DESC NULLS LAST, id) AS day_rank,
       max(popularity) AS popularity,
       bool_or(list_name = 'trending') AS in_trending,
       bool_or(list_name = 'popular') AS in_popular,
       bool_or(list_name = 'now_playing') AS in_now_playing
FROM {{ hot_entries }}
WHERE id IS NOT NULL
GROUP BY snapshot_date, id
QUALIFY day_rank <= 1000
