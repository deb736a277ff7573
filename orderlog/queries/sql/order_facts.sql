SELECT order_id, order_ts::DATE AS order_date, location_code, service_type, total, i.*, p.*, f.*
FROM order_headers o,
     LATERAL (SELECT count(*) AS item_count, sum(extended_price)::DECIMAL(20, 2) AS item_revenue,
                     first(category ORDER BY extended_price DESC, order_item_id) AS main_category
              FROM order_items WHERE order_id = o.order_id) i,
     LATERAL (SELECT count(*) AS payment_count, sum(amount)::DECIMAL(20, 2) AS paid
              FROM payments WHERE order_id = o.order_id) p,
     LATERAL (SELECT count(*) AS feedback_count, avg(rating) AS avg_rating
              FROM feedback WHERE order_id = o.order_id) f
