SELECT category, item_name, count(*) AS times_ordered, sum(qty)::BIGINT AS total_quantity_sold,
       sum(extended_price)::DECIMAL(20, 2) AS total_revenue,
       avg(unit_price) AS avg_unit_price, avg(extended_price) AS avg_extended_price
FROM {{paid_lines}}
GROUP BY ALL
