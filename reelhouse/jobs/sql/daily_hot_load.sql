SELECT list_name, snapshot_date, entry.*
FROM (
    SELECT list_name, snapshot_date, unnest(answer.results) AS entry
    FROM {{ page_answers }}
    WHERE counts
)
