WITH earlier AS {{menu_performance}},
     new_orders AS MATERIALIZED {{merged_orders}},
     new_items AS MATERIALIZED {{merged_order_items}},
     later AS (WITH order_headers AS (FROM new_orders), order_items AS (FROM new_items)
               FROM {{menu_performance}})
SELECT a.*, (a.total_revenue - coalesce(b.total_revenue, 0))::DECIMAL(20, 2) AS revenue_change
FROM later a LEFT JOIN earlier b USING (category, item_name)
