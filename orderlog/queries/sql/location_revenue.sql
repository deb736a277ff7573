SELECT location_code, count(*) AS order_count, count(total) AS paid_orders,
       coalesce(sum(total), 0)::DECIMAL(20, 2) AS revenue
FROM {{last_order_images}}
WHERE operation <> 'DELETE'
GROUP BY ALL
