WITH exported AS (
    SELECT * FROM {{ export_lines }} WHERE file_name = (SELECT max(file_name) FROM id_export_lines)
),
judged AS (
    SELECT *, (original_language NOT IN ('en', 'pt'))::INTEGER AS other_language,
           EXISTS (
               SELECT 1 FROM exported
               WHERE exported.id = films.id AND coalesce(exported.popularity, 0) >= popularity_floor
           ) AS kept
    FROM (SELECT *, unnest([1, 2, 5, 10, 20, 50]::DOUBLE[]) AS popularity_floor
          FROM {{ all_films }}) films
    WHERE decade IS NOT NULL
)
SELECT popularity_floor, decade, count(*) FILTER (kept) AS kept_movies, count(*) AS all_movies,
       avg(budget) FILTER (kept AND budget > 0) AS avg_budget,
       avg(vote_average) FILTER (kept AND vote_count >= 100) AS avg_rating,
       avg(other_language) FILTER (kept) AS other_language_share,
       avg(budget) FILTER (budget > 0) AS avg_budget_all,
       avg(vote_average) FILTER (vote_count >= 100) AS avg_rating_all,
       avg(other_language) AS other_language_share_all
FROM judged
GROUP BY ALL
