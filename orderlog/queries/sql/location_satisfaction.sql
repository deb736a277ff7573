SELECT created_ts::DATE AS day, location_code, count(*) AS feedback_count,
       avg(rating) AS avg_rating, avg(nps) AS avg_nps,
       avg(if(rating >= 4, 100, 0)) AS satisfaction_rate,
       avg(if(nps >= 9, 100, 0)) AS promoter_rate,
       avg(if(nps <= 6, 100, 0)) AS detractor_rate
FROM feedback LEFT JOIN order_headers USING (order_id)
WHERE rating IS NOT NULL AND nps IS NOT NULL
GROUP BY ALL
