WITH marked AS (
    SELECT *,
           first(payment_id) OVER (PARTITION BY order_id, method, amount, auth_code
                                   ORDER BY processed_at NULLS LAST, payment_id) AS kept_payment_id,
           auth_code IS NOT NULL AND payment_id <> kept_payment_id AS voided
    FROM payments SEMI JOIN order_headers USING (order_id)
)
SELECT payment_id, order_id, amount, kept_payment_id,
       (sum(amount) FILTER (NOT voided) OVER (PARTITION BY order_id))::DECIMAL(20, 2) AS paid_after
FROM marked
QUALIFY voided
