WITH scoped AS (
    SELECT 'location' AS scope, date_trunc('week', order_ts)::DATE AS week_start, * FROM order_headers
    UNION ALL
    SELECT 'chain', date_trunc('week', order_ts)::DATE, * REPLACE ('' AS location_code) FROM order_headers
), sales AS (
    SELECT scope, week_start, location_code, count(*) AS order_count, count(total) AS paid_orders,
           sum(total)::DECIMAL(20, 2) AS revenue,
           100 * sum(tip) FILTER (total IS NOT NULL AND subtotal > 0)
               / sum(subtotal) FILTER (total IS NOT NULL AND tip IS NOT NULL AND subtotal > 0)
               AS tip_rate
    FROM scoped
    GROUP BY ALL
), answers AS (
    SELECT scope, week_start, location_code, count(*) AS answer_count, avg(rating) AS avg_rating,
           avg(CASE WHEN nps >= 9 THEN 100 WHEN nps <= 6 THEN -100 ELSE 0 END) AS net_promoter_score
    FROM scoped JOIN feedback USING (order_id)
    WHERE rating IS NOT NULL AND nps IS NOT NULL
    GROUP BY ALL
)
SELECT sales.*, coalesce(answer_count, 0) AS feedback_count, avg_rating, net_promoter_score
FROM sales LEFT JOIN answers USING (scope, week_start, location_code)
