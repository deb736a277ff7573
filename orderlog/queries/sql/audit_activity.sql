SELECT logged_at::DATE AS day, table_name, operation, user_name, count(*) AS entry_count,
       count(DISTINCT record_id) AS record_count,
       min(audit_id) AS first_audit_id, max(audit_id) AS last_audit_id
FROM audit_log
GROUP BY ALL
