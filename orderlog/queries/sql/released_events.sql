WITH judged_events AS MATERIALIZED {{judged_feed_events}}, new_orders AS MATERIALIZED {{merged_orders}},
records AS (
    SELECT 'order_item_added' AS event_type, order_item_id AS row_id FROM {{merged_order_items}}
    UNION ALL SELECT 'payment_captured', payment_id FROM {{merged_payments}}
    UNION ALL SELECT 'feedback_submitted', feedback_id FROM {{merged_feedback}}
), held AS (
    SELECT *, CASE event_type WHEN 'order_item_added' THEN order_item_id
                              WHEN 'payment_captured' THEN payment_id
                              ELSE feedback_id END AS row_id
    FROM judged_events WHERE reason = 'no_order'
), last_payments AS (
    SELECT order_id, total FROM judged_events
    WHERE event_type = 'payment_captured' AND flaw IS NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY order_id)
)
SELECT line_no, h.event_type, h.order_id, h.row_id,
       CASE WHEN o.order_id IS NULL THEN 'waiting'
            WHEN r.row_id IS NOT NULL
              OR count(o.order_id) OVER (PARTITION BY h.event_type, h.row_id ORDER BY line_no) > 1
            THEN 'known'
            ELSE 'inserted' END AS outcome,
       CASE WHEN o.order_id IS NOT NULL THEN if(p.order_id IS NULL, o.total, p.total) END AS order_total
FROM held h
LEFT JOIN new_orders o ON o.order_id = h.order_id
LEFT JOIN last_payments p ON p.order_id = h.order_id
LEFT JOIN records r ON (r.event_type, r.row_id) = (h.event_type, h.row_id)
