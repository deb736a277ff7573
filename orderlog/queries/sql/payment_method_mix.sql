SELECT *, 100 * amount / nullif(sum(amount) OVER (PARTITION BY day, location_code), 0) AS amount_share
FROM (
    SELECT order_ts::DATE AS day, location_code, method, provider, count(*) AS payment_count,
           sum(amount)::DECIMAL(20, 2) AS amount
    FROM payments JOIN order_headers USING (order_id)
    GROUP BY ALL
)
