WITH found(check_name, row_id, order_id, amount) AS (
    SELECT 'orphaned_order_items', order_item_id, order_id, extended_price
    FROM order_items ANTI JOIN order_headers USING (order_id)
    UNION ALL
    SELECT 'orphaned_payments', payment_id, order_id, amount
    FROM payments ANTI JOIN order_headers USING (order_id)
    UNION ALL
    SELECT 'orphaned_feedback', feedback_id, order_id, NULL
    FROM feedback ANTI JOIN order_headers USING (order_id) WHERE order_id IS NOT NULL
    UNION ALL
    SELECT 'orders_without_items', order_id, order_id, total
    FROM order_headers ANTI JOIN order_items USING (order_id)
    UNION ALL
    SELECT 'payment_amount_mismatches', payment_id, order_id, amount - total
    FROM payments JOIN order_headers USING (order_id) WHERE abs(amount - total) > 0.01
    UNION ALL
    SELECT 'negative_amounts', order_id, order_id, least(total, subtotal, tax)
    FROM order_headers WHERE least(total, subtotal, tax) < 0
)
SELECT * REPLACE (amount::DECIMAL(20, 2) AS amount) FROM found
