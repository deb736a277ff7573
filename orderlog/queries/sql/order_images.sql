-- The audited changes to orders, with the fields of their images.
WITH entries AS (
    SELECT *, CASE WHEN json_valid(new_values) THEN new_values END AS image,
              CASE WHEN json_valid(old_values) THEN old_values END AS old_image
    FROM audit_log
    WHERE table_name = 'analytics.orders' AND operation IN ('INSERT', 'UPDATE', 'DELETE')
      AND record_id IS NOT NULL
)
SELECT record_id AS order_id, audit_id, operation, logged_at,
       image ->> '$.service_type' AS service_type,
       try_cast(image ->> '$.order_ts' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS order_ts,
       image ->> '$.location_code' AS location_code,
       try_cast(image ->> '$.subtotal' AS DECIMAL(10, 2)) AS subtotal,
       try_cast(image ->> '$.tax' AS DECIMAL(10, 2)) AS tax,
       try_cast(image ->> '$.tip' AS DECIMAL(10, 2)) AS tip,
       try_cast(image ->> '$.total' AS DECIMAL(10, 2)) AS total,
       try_cast(old_image ->> '$.total' AS DECIMAL(10, 2)) AS deleted_total
FROM entries
