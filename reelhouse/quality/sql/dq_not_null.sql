SELECT model, if(model = 'stg_genres', 'genre_id', 'movie_id') AS column_name, row_count,
       null_keys AS null_count, null_keys = 0 AS passed
FROM {{ silver_keys }}
