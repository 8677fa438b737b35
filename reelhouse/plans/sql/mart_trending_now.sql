SELECT * FROM {{ mart_all_hot_lists }} WHERE list_type <> 'Now Playing'
