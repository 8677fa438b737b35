WITH newest AS (SELECT DISTINCT ON (id) * FROM {{ movie_documents }} ORDER BY id, load_date DESC),
film_genres AS (
    SELECT id, unnest(genres).id AS genre_id FROM raw_movies ANTI JOIN newest USING (id)
    UNION ALL SELECT id, unnest(genres).id FROM newest
),
entries AS (FROM {{ hot_entries }} UNION ALL BY NAME FROM {{ daily_hot_load }})
SELECT id AS movie_id, title, try_cast(popularity AS DECIMAL(38, 9)) AS popularity, genre_name,
       if(list_name = 'trending', 'Trending', 'Popular') AS list_type
FROM entries JOIN film_genres USING (id) JOIN {{ stg_genres }} USING (genre_id)
WHERE list_name <> 'now_playing'
