WITH genres AS (
    SELECT genre_id, name AS label, genre_name,
           (SELECT count(*) FROM {{ stg_movie_genres }} entries WHERE entries.genre_id = id) AS entry_count,
           (SELECT english FROM {{ genre_translations }} known
            WHERE lower(known.label) = lower(trim(name)) AND english <> genre_name) AS suggested_name
    FROM raw_genres JOIN {{ stg_genres }} ON genre_id = id
)
SELECT genre_id, label, genre_name, entry_count,
       CASE WHEN label IS NULL OR trim(label) = '' THEN 'unnamed'
            WHEN suggested_name IS NOT NULL THEN 'untranslated'
            WHEN (SELECT count(*) FROM genres other WHERE other.genre_name = genres.genre_name) > 1 THEN 'shared_name'
            WHEN entry_count = 0 THEN 'unused' END AS issue,
       suggested_name
FROM genres
