WITH documents AS {{ movie_documents }},
corrections AS (
    SELECT later.id AS movie_id, later.load_date, earlier.load_date AS previous_date,
           earlier.budget AS old_budget, later.budget AS new_budget,
           earlier.revenue AS old_revenue, later.revenue AS new_revenue
    FROM documents later
    ASOF JOIN documents earlier ON later.id = earlier.id AND later.load_date > earlier.load_date
    WHERE old_budget IS DISTINCT FROM new_budget OR old_revenue IS DISTINCT FROM new_revenue
)
SELECT corrections.*, count(DISTINCT changed_at) AS notice_count,
       count(changed_at) = 0 AS unannounced
FROM corrections
LEFT JOIN movie_changes ON id = movie_id AND changed_at >= previous_date AND changed_at < load_date
GROUP BY ALL
