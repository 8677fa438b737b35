SELECT id AS movie_id, popularity, vote_average, vote_count,
       first_seen, last_seen, peak_popularity, entry_count
FROM {{ newest_entries }}
JOIN (
    SELECT id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
           max(popularity) AS peak_popularity, count(*) AS entry_count
    FROM {{ hot_entries }}
    GROUP BY id
) USING (id)
