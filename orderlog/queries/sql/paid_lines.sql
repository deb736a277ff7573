SELECT * FROM order_items JOIN order_headers USING (order_id) WHERE total IS NOT NULL
