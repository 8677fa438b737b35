SELECT id AS movie_id, load_date, title, release_date, budget, revenue, runtime, vote_count,
       popularity, count(*) OVER (PARTITION BY id) AS versions_seen
FROM {{ movie_documents }}
QUALIFY load_date = max(load_date) OVER (PARTITION BY id)
