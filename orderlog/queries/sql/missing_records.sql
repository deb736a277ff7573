WITH named AS (
    SELECT event_offset, event_type, lower(json_extract_string(payload, path)) AS row_id,
           lower(payload ->> '$.order_id') AS order_id
    FROM {{readable_raw_log}}
    JOIN (VALUES ('order_created', '$.order_id'), ('order_item_added', '$.order_item_id'),
                 ('payment_captured', '$.payment_id'), ('feedback_submitted', '$.feedback_id')
         ) keys(event_type, path) USING (event_type)
)
SELECT *, EXISTS (FROM audit_log WHERE operation = 'DELETE' AND table_name = 'analytics.orders'
                                   AND record_id = named.order_id) AS order_deleted
FROM named
WHERE row_id IS NULL OR NOT CASE event_type
    WHEN 'order_created' THEN row_id IN (SELECT order_id FROM order_headers)
    WHEN 'order_item_added' THEN row_id IN (SELECT order_item_id FROM order_items)
    WHEN 'payment_captured' THEN row_id IN (SELECT payment_id FROM payments)
    ELSE row_id IN (SELECT feedback_id FROM feedback) END
