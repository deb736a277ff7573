SELECT partition_key,
       coalesce(regexp_full_match(partition_key, 'LOC-ON-[0-9]{3}'), false) AS valid_format,
       count(*) AS event_count, count(order_id) AS linked_events,
       count(order_id) FILTER (location_code IS DISTINCT FROM partition_key) AS wrong_location
FROM {{readable_raw_log}} LEFT JOIN order_headers ON order_id = lower(payload ->> '$.order_id')
GROUP BY partition_key
