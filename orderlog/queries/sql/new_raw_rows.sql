WITH arrivals AS (SELECT *, line_no AS arrival FROM {{feed_events}}), log AS (FROM events_raw)
SELECT event_offset, event_id, event_type, ts, partition_key, payload, received_at AS ingested_at
FROM {{admitted}}
