WITH images AS (
    SELECT f.order_id, finding, CASE WHEN json_valid(new_values) THEN new_values END AS image
    FROM {{audit_findings}} f JOIN audit_log ON audit_id = last_audit_id
    WHERE finding IN ('missing_row', 'money_differs')
), judged_images AS (
    SELECT order_id, finding, o.total AS total_before,
           try_cast(image ->> '$.total' AS DECIMAL(10, 2)) AS image_total,
           CASE WHEN list_bool_or([value IS NOT NULL AND try_cast(value AS DECIMAL(10, 2)) IS NULL
                                   FOR value IN json_extract_string(image, ['$.subtotal', '$.tax', '$.tip', '$.total'])])
                  OR list_bool_or([value IS NOT NULL AND try_cast(value AS TIMESTAMPTZ) IS NULL
                                   FOR value IN json_extract_string(image, ['$.order_ts', '$.created_at', '$.updated_at'])])
                  OR NOT regexp_full_match(image ->> '$.visit_id', '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
                  OR (image ->> '$.order_ts') IS NULL OR (image ->> '$.location_code') IS NULL
                  OR coalesce(image ->> '$.service_type', '') NOT IN ('dine_in', 'takeout', 'delivery')
                THEN 'refused'
                WHEN finding = 'missing_row' THEN 'inserted'
                WHEN o.updated_at <= try_cast(image ->> '$.updated_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                THEN 'updated'
                ELSE 'stale' END AS outcome
    FROM images LEFT JOIN order_headers o USING (order_id)
)
SELECT order_id, finding, outcome, total_before,
       if(outcome IN ('inserted', 'updated'), image_total, total_before) AS total_after,
       CASE outcome WHEN 'inserted' THEN 'INSERT' WHEN 'updated' THEN 'UPDATE' END AS audit_operation
FROM judged_images
