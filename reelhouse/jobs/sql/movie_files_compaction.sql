SELECT load_date, (id - (id % 100000 + 100000) % 100000) // 100000 AS id_range,
       count(*) AS movie_count, min(id) AS min_id, max(id) AS max_id,
       coalesce(sum(len(genres)), 0)::BIGINT AS genre_entries,
       coalesce(sum(len(production_companies)), 0)::BIGINT AS company_entries,
       coalesce(sum(length(overview)), 0)::BIGINT AS overview_chars
FROM {{ movie_documents }}
GROUP BY ALL
