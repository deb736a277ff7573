SELECT order_id,
       CASE WHEN audit_id IS NULL THEN 'not_audited'
            WHEN o.order_id IS NULL THEN if(operation = 'DELETE', NULL, 'missing_row')
            WHEN operation = 'DELETE' THEN 'deleted_but_present'
            WHEN (o.subtotal, o.tax, o.tip, o.total) IS DISTINCT FROM
                 (i.subtotal, i.tax, i.tip, i.total) THEN 'money_differs' END AS finding,
       audit_id AS last_audit_id, o.total AS stored_total
FROM order_headers o FULL JOIN {{last_order_images}} i USING (order_id)
WHERE finding IS NOT NULL
