-- A full rebuild of the catalogue as it stands after each fetch.
WITH fetches AS (SELECT DISTINCT load_date FROM movie_files),
refetched AS (
    SELECT DISTINCT ON (f.load_date, id) f.load_date, id, release_date, budget, revenue
    FROM fetches f JOIN {{ movie_documents }} d ON d.load_date <= f.load_date
    ORDER BY f.load_date, id, d.load_date DESC
),
catalogue AS (
    SELECT * FROM refetched
    UNION ALL
    SELECT load_date, id, release_date, budget, revenue
    FROM (FROM fetches, raw_movies) ANTI JOIN refetched USING (load_date, id)
)
SELECT load_date, year({{ valid_release_date }}) // 10 * 10 AS decade, count(id) AS total_movies,
       avg(budget) AS avg_budget, avg(revenue) AS avg_revenue
FROM catalogue
WHERE budget > 0 AND decade IS NOT NULL
GROUP BY ALL
