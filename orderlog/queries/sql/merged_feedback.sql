SELECT * FROM feedback
UNION ALL
SELECT feedback_id, order_id, customer_id, rating, nps, comment, created_ts, received_at
FROM {{judged_feed_events}}
WHERE reason IS NULL AND event_type = 'feedback_submitted'
  AND feedback_id NOT IN (SELECT feedback_id FROM feedback)
QUALIFY row_number() OVER (PARTITION BY feedback_id ORDER BY line_no) = 1
