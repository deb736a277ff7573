SELECT order_id, location_code, order_ts, order_ts + INTERVAL 2 HOURS AS deadline
FROM order_headers o
WHERE NOT EXISTS (FROM payments WHERE order_id = o.order_id
                    AND processed_at BETWEEN order_ts AND order_ts + INTERVAL 2 HOURS)
