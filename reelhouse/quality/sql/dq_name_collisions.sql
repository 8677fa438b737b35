WITH entries AS (
    SELECT 'actor' AS entity, actor_id AS entity_id, actor_name AS name FROM {{ stg_credits_cast }}
    UNION ALL SELECT 'director', crew_id, crew_name FROM {{ stg_credits_crew }}
    UNION ALL SELECT 'company', company_id, company_name FROM {{ stg_movie_companies }}
)
SELECT entity, entity_id, name,
       count(*) OVER (PARTITION BY entity, name) AS ids_with_name,
       count(*) OVER (PARTITION BY entity, entity_id) AS names_of_id,
       count(*) AS entry_count
FROM entries
WHERE entity_id IS NOT NULL AND name IS NOT NULL
GROUP BY entity, entity_id, name
QUALIFY ids_with_name > 1 OR names_of_id > 1
