-- Expects the "accepted" events and the "known_orders" that they are applied to.
WITH created AS (
    SELECT order_id, visit_id, service_type, order_ts, location_code,
           received_at AS created_at, received_at AS updated_at
    FROM accepted
    WHERE event_type = 'order_created' AND order_id NOT IN (SELECT order_id FROM known_orders)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1
), paid AS (
    SELECT * FROM accepted
    WHERE event_type = 'payment_captured'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no DESC) = 1
), every_order AS (FROM known_orders UNION ALL BY NAME FROM created)
SELECT * FROM every_order WHERE order_id NOT IN (SELECT order_id FROM paid)
UNION ALL
SELECT o.* REPLACE (p.subtotal AS subtotal, p.tax AS tax, p.tip AS tip, p.total AS total,
                    p.received_at AS updated_at)
FROM every_order o JOIN paid p ON p.order_id = o.order_id
