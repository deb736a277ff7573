SELECT lower(payload ->> '$.order_id') AS order_id,
       count(*) FILTER (event_type = 'order_created') AS created_events,
       count(*) FILTER (event_type = 'order_item_added') AS item_events,
       count(*) FILTER (event_type = 'payment_captured') AS payment_events,
       count(*) FILTER (event_type = 'feedback_submitted') AS feedback_events,
       min(ts) AS first_ts, max(ts) AS last_ts,
       CASE WHEN created_events = 0 THEN 'no_order'
            WHEN payment_events > 0 THEN if(feedback_events > 0, 'reviewed', 'paid')
            ELSE if(item_events > 0, 'ordered', 'created') END AS stage
FROM {{readable_raw_log}}
WHERE event_type IN ('order_created', 'order_item_added', 'payment_captured', 'feedback_submitted')
  AND order_id IS NOT NULL
GROUP BY order_id
