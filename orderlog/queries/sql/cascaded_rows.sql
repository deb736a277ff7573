WITH doomed AS (
    SELECT order_id FROM order_headers WHERE order_id IN (SELECT lower(order_id) FROM order_deletions)
)
SELECT 'order_headers' AS table_name, order_id AS row_id, order_id, 'deleted' AS action,
       true AS audited
FROM doomed
UNION ALL
SELECT 'order_items', order_item_id, order_id, 'deleted', false FROM order_items JOIN doomed USING (order_id)
UNION ALL
SELECT 'payments', payment_id, order_id, 'deleted', true FROM payments JOIN doomed USING (order_id)
UNION ALL
SELECT 'feedback', feedback_id, order_id, 'unlinked', false FROM feedback JOIN doomed USING (order_id)
