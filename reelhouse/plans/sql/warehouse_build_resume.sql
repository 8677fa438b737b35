SELECT model, if(model = 'mart_movie_financials', 1, 2)::BIGINT AS published_in_run,
       row_count, counted
FROM {{ gold_figures }}
