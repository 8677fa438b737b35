SELECT id AS movie_id, entry.id AS crew_id, entry.name AS crew_name,
       coalesce(
           MAP {1: 'Feminino', 2: 'Masculino', 3: 'Não-Binário'}[entry.gender], 'Desconhecido'
       ) AS gender,
       entry.job
FROM (SELECT id, unnest(crew_members) AS entry FROM raw_credits)
WHERE entry.job = 'Director'
