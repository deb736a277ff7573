WITH items AS MATERIALIZED {{merged_order_items}},
     paid AS MATERIALIZED {{merged_payments}},
     answers AS MATERIALIZED {{merged_feedback}},
     trail AS MATERIALIZED (
         SELECT record_id FROM audit_log UNION ALL SELECT record_id FROM {{new_audit_entries}})
SELECT order_id, service_type, location_code, total,
       (SELECT count(*) FROM items WHERE order_id = o.order_id) AS item_count,
       (SELECT count(*) FROM paid WHERE order_id = o.order_id) AS payment_count,
       (SELECT count(*) FROM answers WHERE order_id = o.order_id) AS feedback_count,
       (SELECT count(*) FROM trail WHERE record_id = o.order_id) AS audit_count
FROM {{merged_orders}} o
