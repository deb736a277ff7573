SELECT order_id, count(qty) AS item_count, sum(qty)::BIGINT AS total_items,
       sum(extended_price)::DECIMAL(20, 2) AS calculated_subtotal
FROM order_headers LEFT JOIN order_items USING (order_id)
GROUP BY ALL
