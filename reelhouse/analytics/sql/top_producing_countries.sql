WITH made AS (
    SELECT movie_id, country_iso, count(*) OVER (PARTITION BY movie_id) AS countries
    FROM {{ stg_movie_countries }} SEMI JOIN {{ films }} ON id = movie_id
    WHERE country_iso IS NOT NULL
    GROUP BY movie_id, country_iso
),
partners AS (
    SELECT DISTINCT ON (a.country_iso) a.country_iso, b.country_iso AS top_partner, count(*) AS shared
    FROM made a JOIN made b ON a.movie_id = b.movie_id AND a.country_iso <> b.country_iso
    GROUP BY a.country_iso, b.country_iso
    ORDER BY a.country_iso, shared DESC, top_partner
)
SELECT country_iso, count(*) AS total_movies, count(*) FILTER (countries > 1) AS coproductions,
       sum(1 / countries) AS fractional_movies, rank() OVER (ORDER BY count(*) DESC) AS country_rank,
       top_partner, coalesce(shared, 0) AS partner_movies
FROM made LEFT JOIN partners USING (country_iso)
GROUP BY country_iso, top_partner, shared
