WITH order_headers AS (
    SELECT DISTINCT lower(order_id) AS order_id
    FROM order_deletions
    WHERE regexp_full_match(lower(order_id), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
)
SELECT * FROM {{order_metrics}}
