SELECT order_id, count(amount) AS payment_count, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS paid,
       (total - paid)::DECIMAL(20, 2) AS balance,
       CASE WHEN payment_count = 0 THEN 'unpaid'
            WHEN total IS NULL THEN 'no_total'
            WHEN balance > 0.01 THEN 'short'
            WHEN balance < -0.01 THEN 'over'
            ELSE 'settled' END AS status,
       count(auth_code) - count(DISTINCT (method, amount, auth_code)) FILTER (auth_code IS NOT NULL)
           AS repeated_charges
FROM order_headers LEFT JOIN payments USING (order_id)
GROUP BY order_id, total
