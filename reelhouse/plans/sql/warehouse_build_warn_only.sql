SELECT model, 'silver' AS layer, row_count, NULL::BIGINT AS counted, null_keys, repeated_keys
FROM {{ silver_keys }}
UNION ALL
SELECT model, 'gold', row_count, counted, NULL, NULL FROM {{ gold_figures }}
