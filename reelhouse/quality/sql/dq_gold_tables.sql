WITH tested (model, row_count, tests) AS (
    SELECT 'mart_movie_financials', count(*), [
        ('not_null', 'movie_id', count(*) FILTER (movie_id IS NULL)),
        ('in_range', 'budget', count(*) FILTER (budget < 0)),
        ('in_range', 'revenue', count(*) FILTER (revenue < 0)),
        ('unique', 'movie_id', count(*) FILTER (copies > 1 AND movie_id IS NOT NULL))]
    FROM (SELECT *, count(*) OVER (PARTITION BY movie_id) AS copies FROM {{ mart_movie_financials }})
    UNION ALL
    SELECT 'mart_genre_performance', count(*), [
        ('not_null', 'genre_name', count(*) FILTER (genre_name IS NULL)),
        ('in_range', 'avg_budget', count(*) FILTER (avg_budget < 0)),
        ('in_range', 'avg_revenue', count(*) FILTER (avg_revenue < 0)),
        ('unique', 'genre_name', count(*) FILTER (copies > 1 AND genre_name IS NOT NULL))]
    FROM (SELECT *, count(*) OVER (PARTITION BY genre_name) AS copies FROM {{ mart_genre_performance }})
    UNION ALL
    SELECT 'mart_company_performance', count(*), [
        ('not_null', 'company_name', count(*) FILTER (company_name IS NULL)),
        ('in_range', 'total_revenue', count(*) FILTER (total_revenue < 0)),
        ('unique', 'company_name', count(*) FILTER (copies > 1 AND company_name IS NOT NULL))]
    FROM (SELECT *, count(*) OVER (PARTITION BY company_name) AS copies FROM {{ mart_company_performance }})
    UNION ALL
    SELECT 'mart_director_performance', count(*), [
        ('not_null', 'director_name', count(*) FILTER (director_name IS NULL)),
        ('in_range', 'avg_rating', count(*) FILTER (avg_rating NOT BETWEEN 0 AND 10)),
        ('in_range', 'total_box_office', count(*) FILTER (total_box_office < 0)),
        ('unique', 'director_name', count(*) FILTER (copies > 1 AND director_name IS NOT NULL))]
    FROM (SELECT *, count(*) OVER (PARTITION BY director_name) AS copies FROM {{ mart_director_performance }})
    UNION ALL
    SELECT 'mart_actor_performance', count(*), [
        ('not_null', 'actor_name', count(*) FILTER (actor_name IS NULL)),
        ('not_null', 'gender', count(*) FILTER (gender IS NULL)),
        ('unique', 'actor_name,gender', count(*) FILTER (copies > 1 AND actor_name IS NOT NULL AND gender IS NOT NULL))]
    FROM (SELECT *, count(*) OVER (PARTITION BY actor_name, gender) AS copies FROM {{ mart_actor_performance }})
    UNION ALL
    SELECT 'mart_demographics_by_genre', count(*), [
        ('not_null', 'genre_name', count(*) FILTER (genre_name IS NULL)),
        ('not_null', 'gender', count(*) FILTER (gender IS NULL)),
        ('unique', 'genre_name,gender', count(*) FILTER (copies > 1 AND genre_name IS NOT NULL AND gender IS NOT NULL))]
    FROM (SELECT *, count(*) OVER (PARTITION BY genre_name, gender) AS copies FROM {{ mart_demographics_by_genre }})
    UNION ALL
    SELECT 'mart_country_performance', count(*), [
        ('not_null', 'release_year', count(*) FILTER (release_year IS NULL)),
        ('not_null', 'country_name', count(*) FILTER (country_name IS NULL)),
        ('unique', 'release_year,country_name', count(*) FILTER (copies > 1 AND release_year IS NOT NULL AND country_name IS NOT NULL))]
    FROM (SELECT *, count(*) OVER (PARTITION BY release_year, country_name) AS copies FROM {{ mart_country_performance }})
    UNION ALL
    SELECT 'mart_budget_over_time', count(*), [
        ('not_null', 'decade', count(*) FILTER (decade IS NULL)),
        ('in_range', 'avg_budget', count(*) FILTER (avg_budget < 0)),
        ('in_range', 'avg_revenue', count(*) FILTER (avg_revenue < 0)),
        ('unique', 'decade', count(*) FILTER (copies > 1 AND decade IS NOT NULL))]
    FROM (SELECT *, count(*) OVER (PARTITION BY decade) AS copies FROM {{ mart_budget_over_time }})
    UNION ALL
    SELECT 'mart_runtime_evolution', count(*), [
        ('not_null', 'decade', count(*) FILTER (decade IS NULL)),
        ('unique', 'decade', count(*) FILTER (copies > 1 AND decade IS NOT NULL))]
    FROM (SELECT *, count(*) OVER (PARTITION BY decade) AS copies FROM {{ mart_runtime_evolution }})
    UNION ALL
    SELECT 'mart_release_seasonality', count(*), [
        ('not_null', 'release_month', count(*) FILTER (release_month IS NULL)),
        ('in_range', 'avg_revenue', count(*) FILTER (avg_revenue < 0)),
        ('in_range', 'avg_rating', count(*) FILTER (avg_rating NOT BETWEEN 0 AND 10)),
        ('unique', 'release_month', count(*) FILTER (copies > 1 AND release_month IS NOT NULL))]
    FROM (SELECT *, count(*) OVER (PARTITION BY release_month) AS copies FROM {{ mart_release_seasonality }})
    UNION ALL
    SELECT 'mart_genre_by_decade', count(*), [
        ('not_null', 'decade', count(*) FILTER (decade IS NULL)),
        ('in_range', 'avg_rating', count(*) FILTER (avg_rating NOT BETWEEN 0 AND 10)),
        ('unique', 'decade', count(*) FILTER (copies > 1 AND decade IS NOT NULL))]
    FROM (SELECT *, count(*) OVER (PARTITION BY decade) AS copies FROM {{ mart_genre_by_decade }})
    UNION ALL
    SELECT 'mart_trending_now', count(*), [
        ('not_null', 'list_type', count(*) FILTER (list_type IS NULL)),
        ('not_null', 'movie_id', count(*) FILTER (movie_id IS NULL)),
        ('not_null', 'genre_name', count(*) FILTER (genre_name IS NULL))]
    FROM {{ mart_trending_now }}
)
SELECT model, test[1] AS test_name, test[2] AS column_name, row_count, test[3] AS failing_rows,
       failing_rows = 0 AS passed
FROM (SELECT model, row_count, unnest(tests) AS test FROM tested)
