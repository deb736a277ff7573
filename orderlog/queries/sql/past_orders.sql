SELECT order_id, audit_id, service_type, order_ts, location_code, subtotal, tax, tip, total
FROM {{order_images}}
WHERE logged_at <= TIMESTAMP '2025-11-01 19:00:00'
QUALIFY audit_id = max(audit_id) OVER (PARTITION BY order_id) AND operation <> 'DELETE'
