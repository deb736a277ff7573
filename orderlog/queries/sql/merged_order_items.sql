SELECT * FROM order_items
UNION ALL
SELECT order_item_id, order_id, menu_item_id, category, item_name, unit_price, qty,
       extended_price, received_at
FROM {{judged_feed_events}}
WHERE reason IS NULL AND event_type = 'order_item_added'
  AND order_item_id NOT IN (SELECT order_item_id FROM order_items)
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY line_no) = 1
