-- The loaded bronze tables take the names of the stored ones, so that the build reads them.
WITH worklist AS MATERIALIZED (
    SELECT movie_id AS id, DATE '2026-07-01' AS load_date FROM {{ export_worklist }}
),
entries AS MATERIALIZED (SELECT * FROM {{ daily_hot_load }} WHERE id IS NOT NULL),
raw_genres AS MATERIALIZED {{ newest_genres }},
raw_movies AS MATERIALIZED (FROM {{ movie_documents }} SEMI JOIN worklist USING (id, load_date)),
raw_credits AS MATERIALIZED (FROM {{ credit_documents }} SEMI JOIN worklist USING (id, load_date)),
raw_trending AS (SELECT * EXCLUDE (list_name) FROM entries WHERE list_name = 'trending'),
raw_popular AS (SELECT * EXCLUDE (list_name) FROM entries WHERE list_name = 'popular'),
raw_now_playing AS (SELECT * EXCLUDE (list_name) FROM entries WHERE list_name = 'now_playing')
SELECT model AS table_name, layer, row_count, counted FROM {{ tested_build }}
UNION ALL SELECT 'raw_movie_ids', 'bronze', count(*), NULL FROM {{ export_lines }}
UNION ALL SELECT 'raw_genres', 'bronze', count(*), NULL FROM raw_genres
UNION ALL SELECT 'raw_movies', 'bronze', count(*), NULL FROM raw_movies
UNION ALL SELECT 'raw_credits', 'bronze', count(*), NULL FROM raw_credits
UNION ALL SELECT 'raw_trending', 'bronze', count(*), NULL FROM raw_trending
UNION ALL SELECT 'raw_popular', 'bronze', count(*), NULL FROM raw_popular
UNION ALL SELECT 'raw_now_playing', 'bronze', count(*), NULL FROM raw_now_playing
