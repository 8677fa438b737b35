WITH documents AS {{ credit_documents }},
steps AS (
    SELECT id, load_date, lag(load_date) OVER (PARTITION BY id ORDER BY load_date) AS previous_date
    FROM documents
    QUALIFY previous_date IS NOT NULL
),
credits AS (
    SELECT id, load_date AS day, 'actor' AS credit_role, unnest(cast_members).id AS person_id FROM documents
    UNION
    SELECT id, load_date, 'director', member.id
    FROM (SELECT *, unnest(crew_members) AS member FROM documents)
    WHERE member.job = 'Director'
)
SELECT steps.id AS movie_id, load_date, credit_role, person_id,
       if(max(day) = load_date, 'added', 'removed') AS change_type, previous_date
FROM steps JOIN credits ON credits.id = steps.id AND day IN (load_date, previous_date)
WHERE person_id IS NOT NULL
GROUP BY steps.id, load_date, credit_role, person_id, previous_date
HAVING count(*) = 1
