SELECT time_bucket(INTERVAL 1 MINUTE, ingested_at) AS minute, count(*) AS events_per_minute,
       count(DISTINCT event_type) AS event_types, max(event_offset) AS last_offset
FROM events_raw
WHERE ingested_at IS NOT NULL
GROUP BY ALL
