SELECT movie_id, m.id IS NOT NULL AS has_details, c.id IS NOT NULL AS has_credits,
       title, release_date, budget, revenue,
       if(has_details, coalesce(len(genres), 0), NULL) AS genre_count,
       if(has_credits, coalesce(len(cast_members), 0), NULL) AS cast_count,
       if(has_credits, coalesce(len(crew_members), 0), NULL) AS crew_count
FROM {{ export_worklist }}
LEFT JOIN {{ movie_documents }} m ON m.id = movie_id AND m.load_date = DATE '2026-07-01'
LEFT JOIN {{ credit_documents }} c ON c.id = movie_id AND c.load_date = DATE '2026-07-01'
