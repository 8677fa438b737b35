WITH latest AS (
    SELECT * FROM {{ hot_entries }} QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY list_type)
),
charts AS (
    SELECT list_type, id AS movie_id, snapshot_date, min(title) AS title, max(popularity) AS popularity
    FROM latest WHERE id IS NOT NULL GROUP BY ALL
),
genres AS (
    SELECT movie_id, string_agg(genre_name, '|' ORDER BY genre_name) AS names
    FROM {{ film_genres }} GROUP BY ALL
)
SELECT charts.*,
       row_number() OVER (PARTITION BY list_type ORDER BY popularity DESC NULLS LAST, movie_id) AS list_rank,
       coalesce(names, '') AS genre_names
FROM charts LEFT JOIN genres USING (movie_id)
