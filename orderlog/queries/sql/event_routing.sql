SELECT event_type, target_table, target_table IS NOT NULL AS known, count(*) AS event_count,
       min(event_offset) AS first_offset, max(event_offset) AS last_offset, max(ts) AS last_ts
FROM events_raw
LEFT JOIN (VALUES ('order_created', 'order_headers'), ('order_item_added', 'order_items'),
                  ('payment_captured', 'payments'), ('feedback_submitted', 'feedback')
          ) routes(event_type, target_table) USING (event_type)
GROUP BY ALL
