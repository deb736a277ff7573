WITH arrivals AS (SELECT *, line_no AS arrival FROM {{feed_events}}),
     log AS (FROM events_raw WHERE false)
SELECT 'before' AS stage, count(*) AS row_count, coalesce(max(event_offset), 0) AS latest_offset,
       max(ingested_at) AS last_ingested
FROM events_raw
UNION ALL SELECT 'after_reset', 0, 0, NULL
UNION ALL SELECT 'after_reload', count(*), coalesce(max(event_offset), 0), max(received_at)
FROM {{admitted}}
