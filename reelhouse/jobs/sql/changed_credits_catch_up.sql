WITH applied AS (
    SELECT DISTINCT ON (id) load_date, id, cast_members, crew_members
    FROM {{ credit_documents }} d
    SEMI JOIN movie_changes c
        ON c.id = d.id AND date_trunc('month', changed_at) + INTERVAL 1 MONTH = date_trunc('month', load_date)
    ORDER BY id, load_date DESC
),
stored AS (
    SELECT * FROM applied
    UNION ALL SELECT NULL, * FROM raw_credits ANTI JOIN applied USING (id)
)
SELECT id, load_date AS source_date, coalesce(len(cast_members), 0) AS cast_count,
       coalesce(len(crew_members), 0) AS crew_count,
       coalesce(len([member FOR member IN crew_members IF member.job = 'Director']), 0) AS director_count,
       cast_members[1].id AS lead_actor_id
FROM stored
