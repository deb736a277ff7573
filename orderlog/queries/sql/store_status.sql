SELECT count(*) AS events_raw_count,
       (SELECT count(*) FROM order_headers) AS orders_count,
       (SELECT count(*) FROM payments) AS payments_count,
       (SELECT count(*) FROM audit_log) AS audit_count,
       max(ingested_at) AS last_ingested, coalesce(max(event_offset), 0) AS latest_offset,
       count(*) FILTER (ingested_at + INTERVAL 5 MINUTES > (SELECT max(ingested_at) FROM events_raw))
           AS recent_events
FROM events_raw
