-- Who directed what.
SELECT DISTINCT movie_id, crew_id AS director_id
FROM {{ stg_credits_crew }}
WHERE movie_id IS NOT NULL AND crew_id IS NOT NULL
