SELECT time_bucket(INTERVAL 1 HOUR, order_ts) AS hour, location_code, service_type,
       count(*) AS order_count,
       sum(COLUMNS(['subtotal', 'tax', 'tip', 'total']))::DECIMAL(20, 2),
       avg(total) AS avg_order_value
FROM order_headers
WHERE total IS NOT NULL
GROUP BY ALL
