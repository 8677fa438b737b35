SELECT * EXCLUDE (list_type) FROM {{ hot_entries }}
