WITH accepted AS MATERIALIZED (FROM {{judged_feed_events}} WHERE reason IS NULL)
SELECT line_no, 'analytics.orders' AS table_name, received_at AS logged_at, 'INSERT' AS operation,
       order_id AS record_id, NULL::VARCHAR AS old_values, NULL::DECIMAL(10, 2) AS image_amount
FROM accepted
WHERE event_type = 'order_created' AND order_id NOT IN (SELECT order_id FROM order_headers)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1
UNION ALL
SELECT line_no, 'analytics.orders', received_at, 'UPDATE', order_id, NULL, total
FROM accepted
WHERE event_type = 'payment_captured'
UNION ALL
SELECT line_no, 'analytics.payments', received_at, 'INSERT', order_id, NULL, amount
FROM accepted
WHERE event_type = 'payment_captured' AND payment_id NOT IN (SELECT payment_id FROM payments)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY line_no) = 1
