WITH entries AS (
    SELECT id, unnest(cast_members).gender AS gender, generate_subscripts(cast_members, 1) AS place
    FROM raw_credits
    WHERE id IN (SELECT id FROM raw_credits GROUP BY id HAVING count(*) = 1)
)
SELECT genre_name, decade, count(DISTINCT id) AS total_movies,
       count(*) FILTER (gender = 1) AS female_credits,
       count(*) FILTER (gender = 2) AS male_credits,
       count(*) FILTER (gender = 3) AS non_binary_credits,
       count(*) FILTER (coalesce(gender, 0) NOT IN (1, 2, 3)) AS unknown_credits,
       female_credits / count(*) AS female_share,
       count(*) FILTER (gender = 1 AND place = 1) / total_movies AS female_lead_share
FROM {{ films }} JOIN entries USING (id) JOIN {{ film_genres }} ON movie_id = id
WHERE decade IS NOT NULL
GROUP BY genre_name, decade
