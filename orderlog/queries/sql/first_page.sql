SELECT * EXCLUDE (ingested_at, ingested_by), max(event_offset) OVER () AS next_since
FROM (FROM events_raw WHERE event_offset > 0 ORDER BY event_offset LIMIT 1000)
