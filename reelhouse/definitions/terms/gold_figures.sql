-- Size of each gold table, what it adds up to, and the silver models beneath it.
SELECT 'mart_movie_financials' AS model, count(*) AS row_count, NULL::BIGINT AS counted,
       ['stg_movies'] AS needs
FROM {{ mart_movie_financials }}
UNION ALL
SELECT 'mart_genre_performance', count(*), sum(total_movies)::BIGINT,
       ['stg_movies', 'stg_genres', 'stg_movie_genres']
FROM {{ mart_genre_performance }}
UNION ALL
SELECT 'mart_company_performance', count(*), sum(total_movies)::BIGINT,
       ['stg_movies', 'stg_movie_companies']
FROM {{ mart_company_performance }}
UNION ALL
SELECT 'mart_director_performance', count(*), sum(total_movies)::BIGINT,
       ['stg_movies', 'stg_credits_crew']
FROM {{ mart_director_performance }}
UNION ALL
SELECT 'mart_actor_performance', count(*), sum(total_movies)::BIGINT,
       ['stg_movies', 'stg_credits_cast']
FROM {{ mart_actor_performance }}
UNION ALL
SELECT 'mart_demographics_by_genre', count(*), sum(total_actors)::BIGINT,
       ['stg_credits_cast', 'stg_genres', 'stg_movie_genres']
FROM {{ mart_demographics_by_genre }}
UNION ALL
SELECT 'mart_country_performance', count(*), sum(total_movies)::BIGINT,
       ['stg_movies', 'stg_movie_countries']
FROM {{ mart_country_performance }}
UNION ALL
SELECT 'mart_budget_over_time', count(*), sum(total_movies)::BIGINT, ['stg_movies']
FROM {{ mart_budget_over_time }}
UNION ALL
SELECT 'mart_runtime_evolution', count(*), sum(total_movies)::BIGINT, ['stg_movies']
FROM {{ mart_runtime_evolution }}
UNION ALL
SELECT 'mart_release_seasonality', count(*), sum(total_movies)::BIGINT, ['stg_movies']
FROM {{ mart_release_seasonality }}
UNION ALL
SELECT 'mart_genre_by_decade', count(*), sum(total_movies)::BIGINT,
       ['stg_movies', 'stg_genres', 'stg_movie_genres']
FROM {{ mart_genre_by_decade }}
UNION ALL
SELECT 'mart_trending_now', count(*), NULL,
       ['stg_trending', 'stg_popular', 'stg_genres', 'stg_movie_genres']
FROM {{ mart_trending_now }}
