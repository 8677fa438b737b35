WITH notices AS (
    SELECT *, coalesce(
        changed_at > lag(changed_at) OVER (PARTITION BY id ORDER BY changed_at) + INTERVAL 30 MINUTES, true
    ) AS begins
    FROM movie_changes
    WHERE id IS NOT NULL AND received_at <= changed_at + INTERVAL 168 HOURS
),
bursts AS (SELECT *, sum(begins::INT) OVER (PARTITION BY id ORDER BY changed_at) AS burst FROM notices)
SELECT id AS movie_id, min(changed_at) AS first_change, max(changed_at) AS last_change,
       count(*) AS notice_count, max(received_at) AS last_received
FROM bursts
GROUP BY id, burst
