-- Each page answer once, and whether it counts.
SELECT *, coalesce(answer.page BETWEEN 1 AND 50 AND answer.page <= answer.total_pages, false) AS counts
FROM (
    SELECT list_name, snapshot_date, from_json({{ body_object }}, '{
        "page": "BIGINT", "total_pages": "BIGINT",
        "results": [{"id": "BIGINT", "title": "VARCHAR", "popularity": "DOUBLE",
                     "vote_average": "DOUBLE", "vote_count": "BIGINT", "release_date": "VARCHAR"}]
    }') AS answer
    FROM (SELECT DISTINCT * FROM list_pages)
)
