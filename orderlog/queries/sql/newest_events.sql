SELECT * EXCLUDE (ingested_at, ingested_by) FROM events_raw ORDER BY event_offset DESC LIMIT 100000
