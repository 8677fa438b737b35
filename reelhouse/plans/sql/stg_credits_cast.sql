SELECT id AS movie_id, entry.id AS actor_id, entry.name AS actor_name,
       coalesce(MAP {1: 'Female', 2: 'Male', 3: 'Non-Binary'}[entry.gender], 'Unknown') AS gender,
       entry.character AS "character"
FROM (SELECT id, unnest(cast_members) AS entry FROM raw_credits)
