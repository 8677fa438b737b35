WITH calendar AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
           AS snapshot_date
    FROM list_pages
),
due AS (SELECT unnest(['trending', 'popular', 'now_playing']) AS list_name, * FROM calendar),
days AS (
    SELECT list_name, snapshot_date, count(counts) AS responses,
           count(*) FILTER (NOT counts) AS rejected_responses,
           least(greatest(max(answer.total_pages), 1), 50) AS expected_pages,
           coalesce(list(DISTINCT answer.page) FILTER (counts), []) AS pages
    FROM due LEFT JOIN {{ page_answers }} USING (list_name, snapshot_date)
    GROUP BY ALL
)
SELECT * EXCLUDE (pages), len(pages) AS loaded_pages,
       coalesce(array_to_string(
           [page FOR page IN generate_series(1, expected_pages) IF NOT list_contains(pages, page)], ','
       ), '') AS missing_pages
FROM days
