SELECT snapshot_date - age::INT AS window_start, genre_name, count(*) AS entry_count,
       avg(popularity) AS avg_popularity, max(popularity) AS peak_popularity
FROM raw_trending JOIN {{ film_genres }} ON movie_id = id, range(7) ages (age)
GROUP BY ALL
