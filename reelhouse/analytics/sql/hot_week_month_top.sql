SELECT time_span, list_type, genre_name,
       row_number() OVER (
           PARTITION BY time_span, list_type, genre_name ORDER BY max(popularity) DESC, movie_id
       ) AS genre_rank,
       movie_id, max(popularity) AS peak_popularity, count(DISTINCT snapshot_date) AS days_listed
FROM {{ hot_entries }}
JOIN (VALUES ('week', 7), ('month', 30)) spans (time_span, days)
    ON DATE '2026-07-04' - snapshot_date BETWEEN 0 AND days - 1
JOIN {{ film_genres }} ON movie_id = id
WHERE popularity IS NOT NULL AND list_name <> 'now_playing'
GROUP BY time_span, list_type, genre_name, movie_id
QUALIFY genre_rank <= 10
