WITH earlier AS {{hourly_sales}},
     new_orders AS MATERIALIZED {{merged_orders}},
     later AS (WITH order_headers AS (FROM new_orders) FROM {{hourly_sales}})
SELECT a.*,
       CASE WHEN b.order_count IS NULL THEN 'added'
            WHEN (a.order_count, a.subtotal, a.tax, a.tip, a.total) IS DISTINCT FROM
                 (b.order_count, b.subtotal, b.tax, b.tip, b.total) THEN 'changed'
            ELSE 'same' END AS refresh_state
FROM later a LEFT JOIN earlier b USING (hour, location_code, service_type)
