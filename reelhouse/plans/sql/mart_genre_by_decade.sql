SELECT DISTINCT ON (decade) *
FROM (
    SELECT decade, genre_name AS top_genre, count(DISTINCT id) AS total_movies,
           avg(popularity) AS avg_popularity, avg(vote_average) AS avg_rating
    FROM {{ dated_movies }} JOIN {{ genre_entries }} ON id = movie_id
    GROUP BY ALL
)
ORDER BY decade, total_movies DESC, top_genre NULLS LAST
