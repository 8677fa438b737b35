WITH fields AS (
    SELECT id, load_date, field_name, value
    FROM (
        SELECT id, load_date, to_json(COLUMNS(* EXCLUDE (id, load_date, landed_at, body)))::VARCHAR
        FROM {{ movie_documents }}
    )
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (id, load_date))))
),
compared AS (
    SELECT load_date, field_name, value IS DISTINCT FROM lag(value) OVER fetches AS changed
    FROM fields
    WINDOW fetches AS (PARTITION BY id, field_name ORDER BY load_date)
    QUALIFY row_number() OVER fetches > 1
)
SELECT load_date, count(*) AS refetched_movies, field_name,
       count(*) FILTER (changed) AS changed_movies, avg(changed::INTEGER) AS change_rate,
       field_name IN ('popularity', 'vote_average', 'vote_count') AS is_hot_field
FROM compared
GROUP BY load_date, field_name
