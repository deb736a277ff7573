SELECT * EXCLUDE (ingested_by) FROM events_raw UNION ALL SELECT * FROM {{new_raw_rows}}
