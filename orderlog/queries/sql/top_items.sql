WITH ranked AS (
    SELECT location_code, category, item_name, sum(extended_price)::DECIMAL(20, 2) AS revenue,
           sum(qty)::BIGINT AS quantity,
           row_number() OVER (PARTITION BY location_code
                              ORDER BY revenue DESC, category, item_name)::INTEGER AS position
    FROM {{paid_lines}}
    GROUP BY location_code, category, item_name
), ratings AS (
    SELECT location_code, category, item_name, avg(rating) AS avg_rating
    FROM (SELECT DISTINCT location_code, category, item_name, order_id FROM {{paid_lines}})
    JOIN feedback USING (order_id)
    GROUP BY ALL
)
SELECT location_code, position, category, item_name, revenue, quantity, avg_rating
FROM ranked LEFT JOIN ratings USING (location_code, category, item_name)
WHERE position <= 10
