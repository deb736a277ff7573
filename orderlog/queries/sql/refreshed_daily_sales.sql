WITH new_orders AS MATERIALIZED {{merged_orders}}
SELECT * FROM (WITH order_headers AS (FROM new_orders) FROM {{daily_sales}})
