SELECT count(*) AS recent_events, max(ingested_at) AS last_ingestion,
       count(DISTINCT event_type) AS event_types, if(count(*) > 0, 'healthy', 'warning') AS status
FROM events_raw
WHERE ingested_at + INTERVAL 300 SECONDS >= (SELECT max(ingested_at) FROM events_raw)
