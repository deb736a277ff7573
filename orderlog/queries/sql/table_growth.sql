WITH sizes(table_name, rows_before, rows_after, money) AS (
    SELECT 'events_raw', (SELECT count(*) FROM events_raw), count(*), NULL FROM {{merged_raw_log}}
    UNION ALL
    SELECT 'order_headers', (SELECT count(*) FROM order_headers), count(*), sum(total)
    FROM {{merged_orders}}
    UNION ALL
    SELECT 'order_items', (SELECT count(*) FROM order_items), count(*), sum(extended_price)
    FROM {{merged_order_items}}
    UNION ALL
    SELECT 'payments', (SELECT count(*) FROM payments), count(*), sum(amount)
    FROM {{merged_payments}}
    UNION ALL
    SELECT 'feedback', (SELECT count(*) FROM feedback), count(*), NULL FROM {{merged_feedback}}
    UNION ALL
    SELECT 'audit_log', count(*), count(*) + (SELECT count(*) FROM {{new_audit_entries}}), NULL
    FROM audit_log
    UNION ALL
    SELECT 'rejected_events', 0, count(*), NULL FROM {{refused_events}}
)
SELECT table_name, rows_before, rows_after - rows_before AS rows_added, rows_after,
       money::DECIMAL(20, 2) AS money_after
FROM sizes
