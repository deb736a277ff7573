SELECT *, 100 * revenue / nullif(sum(revenue) OVER (PARTITION BY location_code, daypart), 0)
              AS revenue_share
FROM (
    SELECT location_code,
           CASE WHEN hour(order_ts) BETWEEN 6 AND 10 THEN 'morning'
                WHEN hour(order_ts) BETWEEN 11 AND 14 THEN 'midday'
                WHEN hour(order_ts) BETWEEN 17 AND 22 THEN 'evening'
                ELSE 'other' END AS daypart,
           category, count(DISTINCT order_id) AS order_count, sum(qty)::BIGINT AS quantity,
           sum(extended_price)::DECIMAL(20, 2) AS revenue
    FROM {{paid_lines}}
    GROUP BY ALL
)
