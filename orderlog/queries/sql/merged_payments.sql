SELECT * FROM payments
UNION ALL
SELECT payment_id, order_id, method, provider, amount, auth_code, received_at
FROM {{judged_feed_events}}
WHERE reason IS NULL AND event_type = 'payment_captured'
  AND payment_id NOT IN (SELECT payment_id FROM payments)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY line_no) = 1
