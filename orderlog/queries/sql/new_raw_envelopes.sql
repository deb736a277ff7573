SELECT * EXCLUDE (payload) FROM {{new_raw_rows}}
