SELECT audit_id, order_id, row_number() OVER history AS version_no, operation,
       logged_at AS valid_from, lead(logged_at) OVER history AS valid_to,
       CASE operation WHEN 'UPDATE' THEN lag(total) OVER history
                      WHEN 'DELETE' THEN deleted_total END AS old_total,
       total AS new_total,
       lead(audit_id) OVER history IS NULL AND operation <> 'DELETE' AS is_current
FROM {{order_images}}
WINDOW history AS (PARTITION BY order_id ORDER BY audit_id)
