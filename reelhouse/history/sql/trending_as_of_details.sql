WITH known AS (
    SELECT DISTINCT ON (id, snapshot_date) id, snapshot_date, load_date, budget, revenue, status
    FROM (SELECT DISTINCT id, snapshot_date FROM raw_trending) JOIN {{ movie_documents }} USING (id)
    WHERE load_date <= snapshot_date AND landed_at::DATE <= snapshot_date
    ORDER BY id, snapshot_date, load_date DESC
)
SELECT id AS movie_id, snapshot_date, popularity, load_date AS details_date, budget, revenue, status
FROM raw_trending LEFT JOIN known USING (id, snapshot_date)
