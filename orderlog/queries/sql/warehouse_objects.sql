SELECT 'events_raw' AS object_name, 'raw_data' AS area, 'table' AS kind, count(*) AS row_count
FROM events_raw
UNION ALL SELECT 'event_staging', 'staging', 'table', count(*) FROM event_staging
UNION ALL SELECT 'order_headers', 'analytics', 'table', count(*) FROM order_headers
UNION ALL SELECT 'order_items', 'analytics', 'table', count(*) FROM order_items
UNION ALL SELECT 'payments', 'analytics', 'table', count(*) FROM payments
UNION ALL SELECT 'feedback', 'analytics', 'table', count(*) FROM feedback
UNION ALL SELECT 'audit_log', 'analytics', 'table', count(*) FROM audit_log
UNION ALL SELECT 'hourly_sales', 'analytics', 'view', count(*) FROM {{hourly_sales}}
UNION ALL SELECT 'daily_sales', 'analytics', 'view', count(*) FROM {{daily_sales}}
UNION ALL SELECT 'menu_performance', 'analytics', 'view', count(*) FROM {{menu_performance}}
UNION ALL SELECT 'satisfaction_summary', 'analytics', 'view', count(*) FROM {{satisfaction_summary}}
