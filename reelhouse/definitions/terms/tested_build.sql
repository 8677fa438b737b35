-- Every model after a build in which failed tests block the tables above them.
WITH tested AS (
    SELECT *, null_keys > 0 OR coalesce(repeated_keys, 0) > 0 AS failed FROM {{ silver_keys }}
),
marts AS (
    SELECT *, (
        SELECT string_agg(t.model, ',' ORDER BY t.model) FROM tested t
        WHERE t.failed AND list_contains(g.needs, t.model)
    ) AS blocked_by
    FROM {{ gold_figures }} g
)
SELECT model, 'silver' AS layer, if(failed, 'failed', 'built') AS status,
       NULL::VARCHAR AS blocked_by, row_count, NULL::BIGINT AS counted
FROM tested
UNION ALL
SELECT model, 'gold', if(blocked_by IS NULL, 'built', 'skipped'), blocked_by,
       if(blocked_by IS NULL, row_count, NULL), if(blocked_by IS NULL, counted, NULL)
FROM marts
