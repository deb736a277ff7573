SELECT order_ts::DATE::TIMESTAMP AS day, location_code, count(*) AS order_count,
       sum(total)::DECIMAL(20, 2) AS total_revenue, avg(total) AS avg_order_value,
       sum(tip)::DECIMAL(20, 2) AS total_tips, avg(tip) AS avg_tip
FROM order_headers
WHERE total IS NOT NULL
GROUP BY ALL
