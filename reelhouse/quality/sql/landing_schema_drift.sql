WITH keys AS (
    SELECT load_date, field.key AS field_name,
           CASE field.type WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string'
                WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'BOOLEAN' THEN 'boolean'
                ELSE 'number' END AS json_type,
           true AS present
    FROM {{ movie_documents }} documents, json_each(documents.body) field
),
months AS (
    SELECT load_date, field_name, count(present) AS present_count,
           count(present) - count(json_type) AS null_count,
           coalesce(string_agg(DISTINCT json_type, ',' ORDER BY json_type), '') AS json_types
    FROM (FROM (SELECT DISTINCT load_date FROM keys), (SELECT DISTINCT field_name FROM keys))
    LEFT JOIN keys USING (load_date, field_name)
    GROUP BY load_date, field_name
)
SELECT *,
       CASE WHEN lag(present_count) OVER earlier = 0 AND present_count > 0 THEN 'added'
            WHEN lag(present_count) OVER earlier > 0 AND present_count = 0 THEN 'removed'
            WHEN json_types <> '' AND lag(json_types) OVER earlier NOT IN ('', json_types) THEN 'retyped'
            ELSE 'none' END AS drift
FROM months
WINDOW earlier AS (PARTITION BY field_name ORDER BY load_date)
