WITH listed AS (
    SELECT DISTINCT ON (id) * FROM {{ hot_entries }}
    ORDER BY id, snapshot_date DESC, loaded_at DESC, title DESC NULLS LAST, release_date DESC NULLS LAST
),
stored AS (
    SELECT DISTINCT ON (id) * FROM raw_movies
    ORDER BY id, vote_count DESC, title DESC, release_date DESC
),
compared AS (
    SELECT id AS movie_id, 'title' AS field_name, stored.title AS stored_value,
           listed.title AS listed_value, snapshot_date AS listed_on
    FROM stored JOIN listed USING (id)
    UNION ALL
    SELECT id, 'release_date', stored.release_date, listed.release_date, snapshot_date
    FROM stored JOIN listed USING (id)
)
SELECT * FROM compared WHERE listed_value <> '' AND listed_value IS DISTINCT FROM stored_value
