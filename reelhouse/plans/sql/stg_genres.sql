SELECT id AS genre_id, coalesce(english, name) AS genre_name
FROM raw_genres LEFT JOIN {{ genre_translations }} ON label = name
