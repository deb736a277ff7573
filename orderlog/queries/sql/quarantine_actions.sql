WITH new_orders AS MATERIALIZED {{merged_orders}}, refused AS (
    SELECT line_no, event_type, reason, order_id,
           CASE event_type WHEN 'order_created' THEN order_id
                           WHEN 'order_item_added' THEN order_item_id
                           WHEN 'payment_captured' THEN payment_id
                           WHEN 'feedback_submitted' THEN feedback_id END AS id
    FROM {{judged_feed_events}}
    WHERE reason IS NOT NULL
)
SELECT line_no, event_type, reason,
       CASE WHEN regexp_full_match(id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') THEN id END AS row_id,
       CASE WHEN CASE event_type
                WHEN 'order_created' THEN id IN (SELECT order_id FROM new_orders)
                WHEN 'order_item_added' THEN id IN (SELECT order_item_id FROM {{merged_order_items}})
                WHEN 'payment_captured' THEN id IN (SELECT payment_id FROM {{merged_payments}})
                ELSE id IN (SELECT feedback_id FROM {{merged_feedback}})
            END THEN 'none'
            WHEN reason = 'no_order' AND order_id IN (SELECT order_id FROM new_orders) THEN 'resend'
            ELSE 'repair' END AS action
FROM refused
