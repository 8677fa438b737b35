WITH metrics AS (
    SELECT id AS movie_id, title, unnest(['budget', 'revenue', 'profit', 'roi']) AS metric,
           unnest([budget, revenue, revenue - budget, (revenue - budget) / budget]) AS metric_value
    FROM {{ films }}
    WHERE budget > 0 AND revenue > 0
)
SELECT metric, movie_id, title, metric_value,
       rank() OVER (PARTITION BY metric ORDER BY metric_value DESC) AS metric_rank
FROM metrics
QUALIFY metric_rank <= 10
