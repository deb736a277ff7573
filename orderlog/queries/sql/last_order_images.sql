SELECT * FROM {{order_images}} QUALIFY audit_id = max(audit_id) OVER (PARTITION BY order_id)
