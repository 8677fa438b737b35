WITH starts AS (
    SELECT *, (title, release_date, budget, revenue, runtime, status) AS cold FROM {{ movie_documents }}
    QUALIFY cold IS DISTINCT FROM lag(cold) OVER (PARTITION BY id ORDER BY load_date)
)
SELECT id AS movie_id, row_number() OVER film AS version_no, load_date AS valid_from,
       lead(load_date) OVER film AS valid_to, title, release_date, budget, revenue, runtime, status
FROM starts
WINDOW film AS (PARTITION BY id ORDER BY load_date)
