WITH lists AS (
    SELECT page_id, fetched_at, json_extract(CASE WHEN json_valid(body) THEN body END, '$.events[*]') AS entries
    FROM feed_pages
), texts AS (
    SELECT page_id, fetched_at, generate_subscripts(entries, 1)::INTEGER AS position,
           unnest(entries)::VARCHAR AS text
    FROM lists
), arrivals AS (SELECT *, [page_id, position] AS arrival FROM {{envelopes}}),
   log AS (FROM events_raw)
SELECT event_offset, event_id, event_type, ts, partition_key, payload, page_id, position,
       fetched_at AS ingested_at
FROM {{admitted}}
