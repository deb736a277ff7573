SELECT * FROM events_raw ORDER BY ingested_at DESC NULLS LAST, event_offset DESC LIMIT 10
