-- Every film once, as on its row with the most votes.
SELECT DISTINCT ON (id) *, year(release_date) // 10 * 10 AS decade
FROM (
    SELECT * REPLACE ({{ valid_release_date }} AS release_date),
           list_sort(list_distinct([c.iso_3166_1 FOR c IN production_countries])) AS country_codes
    FROM raw_movies
    WHERE id IS NOT NULL
)
ORDER BY id, vote_count DESC, release_date DESC, original_language DESC, budget DESC, revenue DESC,
         vote_average DESC, country_codes DESC
