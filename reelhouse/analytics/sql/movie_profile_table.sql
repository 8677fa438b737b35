WITH billing AS (
    SELECT id AS movie_id, member.name, min(place) AS place
    FROM (
        SELECT id, unnest(cast_members) AS member, generate_subscripts(cast_members, 1) AS place
        FROM raw_credits
    )
    WHERE member.name IS NOT NULL
    GROUP BY ALL
),
leads AS (SELECT * FROM billing QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY place, name) <= 3)
SELECT id AS movie_id, title, year(release_date) AS release_year,
       coalesce((
           SELECT string_agg(genre_name, '|' ORDER BY genre_name)
           FROM {{ film_genres }} g WHERE g.movie_id = f.id
       ), '') AS genre_names,
       coalesce((
           SELECT string_agg(DISTINCT crew_name, '|' ORDER BY crew_name)
           FROM {{ stg_credits_crew }} d WHERE d.movie_id = f.id
       ), '') AS director_names,
       coalesce((
           SELECT string_agg(name, '|' ORDER BY place, name) FROM leads l WHERE l.movie_id = f.id
       ), '') AS lead_actors,
       (SELECT count(*) FROM {{ roles }} r WHERE r.movie_id = f.id) AS cast_size,
       (SELECT count(DISTINCT snapshot_date) FROM raw_trending t WHERE t.id = f.id) AS trending_days
FROM {{ films }} f
