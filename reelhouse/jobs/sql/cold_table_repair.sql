WITH variants AS (
    SELECT 'raw_movies' AS table_name, id, vote_count AS freshness, copies
    FROM (SELECT *, count(*) AS copies FROM raw_movies GROUP BY ALL)
    UNION ALL
    SELECT 'raw_credits', id, coalesce(len(cast_members), 0) + coalesce(len(crew_members), 0), copies
    FROM (SELECT *, count(*) AS copies FROM raw_credits GROUP BY ALL)
),
judged AS (
    SELECT *, id IS NOT NULL AND row_number() OVER (
        PARTITION BY table_name, id ORDER BY freshness DESC NULLS LAST, copies DESC
    ) = 1 AS stays
    FROM variants
)
SELECT table_name, id AS movie_id,
       CASE WHEN id IS NULL THEN 'no_id' WHEN stays THEN 'copy' ELSE 'conflict' END AS reason,
       sum(copies - stays::INTEGER)::BIGINT AS removed_rows
FROM judged
GROUP BY ALL
HAVING removed_rows > 0
