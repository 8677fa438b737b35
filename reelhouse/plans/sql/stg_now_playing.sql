SELECT * EXCLUDE (list_name) FROM {{ typed_entries }} WHERE list_name = 'now_playing'
