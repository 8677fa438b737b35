SELECT genre_name, gender, count(actor_id) AS total_actors
FROM {{ stg_credits_cast }} JOIN {{ genre_entries }} USING (movie_id)
GROUP BY ALL
