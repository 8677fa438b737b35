WITH delays AS (
    SELECT 'raw_' || list_name AS table_name, loaded_at::DATE - snapshot_date AS days_late
    FROM {{ hot_entries }}
    UNION ALL SELECT 'movie_files', landed_at::DATE - load_date FROM movie_files
    UNION ALL SELECT 'credit_files', landed_at::DATE - load_date FROM credit_files
    UNION ALL SELECT 'movie_changes', received_at::DATE - changed_at::DATE FROM movie_changes
)
SELECT table_name, days_late, count(*) AS row_count,
       sum(count(*)) OVER (PARTITION BY table_name ORDER BY days_late)
           / sum(count(*)) OVER (PARTITION BY table_name) AS arrived_share
FROM delays
GROUP BY table_name, days_late
