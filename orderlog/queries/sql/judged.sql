-- Expects relations "events" and "known_orders". Adds the "reason" to refuse an event, if any.
SELECT *,
       coalesce(flaw, CASE
           WHEN event_type IN ('order_item_added', 'payment_captured', 'feedback_submitted')
            AND order_id IS NOT NULL
            AND order_id NOT IN (SELECT order_id FROM known_orders)
            AND NOT bool_or(event_type = 'order_created' AND flaw IS NULL)
                    OVER (PARTITION BY order_id ORDER BY line_no)
           THEN 'no_order' END) AS reason
FROM {{validated}}
