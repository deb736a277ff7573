WITH days AS (SELECT location_code, day::DATE AS day, total_revenue AS revenue FROM {{daily_sales}})
SELECT d.location_code, d.day, d.revenue,
       (sum(e.revenue) FILTER (e.day > d.day - 7))::DECIMAL(20, 2) AS revenue_7d,
       (sum(e.revenue) FILTER (e.day >= date_trunc('month', d.day)))::DECIMAL(20, 2) AS month_to_date,
       max(e.revenue) FILTER (e.day = d.day - 7) AS previous_week_revenue,
       CASE WHEN previous_week_revenue > 0
            THEN 100 * (d.revenue - previous_week_revenue) / previous_week_revenue END AS week_change
FROM days d JOIN days e ON e.location_code = d.location_code AND e.day <= d.day
GROUP BY d.location_code, d.day, d.revenue
