-- Expects a relation "events". Adds the payload's typed fields and a row-level "flaw".
WITH rules(event_type, name, kind, required) AS (
    VALUES ('order_created', 'order_id', 'uuid', true),
           ('order_created', 'visit_id', 'uuid', false),
           ('order_created', 'service_type', 'text', true),
           ('order_created', 'order_ts', 'time', true),
           ('order_created', 'location_code', 'text', true),
           ('order_item_added', 'order_item_id', 'uuid', true),
           ('order_item_added', 'order_id', 'uuid', true),
           ('order_item_added', 'menu_item_id', 'uuid', false),
           ('order_item_added', 'category', 'text', true),
           ('order_item_added', 'item_name', 'text', true),
           ('order_item_added', 'unit_price', 'money', true),
           ('order_item_added', 'qty', 'integer', true),
           ('order_item_added', 'extended_price', 'money', true),
           ('payment_captured', 'payment_id', 'uuid', true),
           ('payment_captured', 'order_id', 'uuid', true),
           ('payment_captured', 'method', 'text', true),
           ('payment_captured', 'amount', 'money', true),
           ('payment_captured', 'subtotal', 'money', false),
           ('payment_captured', 'tax', 'money', false),
           ('payment_captured', 'tip', 'money', false),
           ('payment_captured', 'total', 'money', false),
           ('feedback_submitted', 'feedback_id', 'uuid', true),
           ('feedback_submitted', 'order_id', 'uuid', false),
           ('feedback_submitted', 'customer_id', 'uuid', false),
           ('feedback_submitted', 'rating', 'integer', false),
           ('feedback_submitted', 'nps', 'integer', false),
           ('feedback_submitted', 'created_ts', 'time', true)
), given AS (
    SELECT line_no, kind, required, json_extract_string(payload, '$.' || name) AS value
    FROM events JOIN rules USING (event_type)
), field_flaws AS (
    SELECT line_no,
           bool_or(value IS NOT NULL AND NOT CASE kind
               WHEN 'uuid' THEN regexp_full_match(value, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
               WHEN 'time' THEN try_cast(value AS TIMESTAMPTZ) IS NOT NULL
               WHEN 'money' THEN try_cast(value AS DECIMAL(10, 2)) IS NOT NULL
               WHEN 'integer' THEN try_cast(try_cast(value AS DECIMAL(18, 0)) AS INTEGER) IS NOT NULL
               ELSE true END) AS has_bad_value,
           bool_or(required AND value IS NULL) AS has_missing_value
    FROM given
    GROUP BY line_no
), typed AS (
    SELECT *,
           lower(payload ->> '$.order_id') AS order_id,
           lower(payload ->> '$.visit_id') AS visit_id,
           payload ->> '$.service_type' AS service_type,
           try_cast(payload ->> '$.order_ts' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS order_ts,
           payload ->> '$.location_code' AS location_code,
           lower(payload ->> '$.order_item_id') AS order_item_id,
           lower(payload ->> '$.menu_item_id') AS menu_item_id,
           payload ->> '$.category' AS category,
           payload ->> '$.item_name' AS item_name,
           try_cast(payload ->> '$.unit_price' AS DECIMAL(10, 2)) AS unit_price,
           try_cast(try_cast(payload ->> '$.qty' AS DECIMAL(18, 0)) AS INTEGER) AS qty,
           try_cast(payload ->> '$.extended_price' AS DECIMAL(10, 2)) AS extended_price,
           lower(payload ->> '$.payment_id') AS payment_id,
           payload ->> '$.method' AS method,
           payload ->> '$.provider' AS provider,
           try_cast(payload ->> '$.amount' AS DECIMAL(10, 2)) AS amount,
           payload ->> '$.auth_code' AS auth_code,
           try_cast(payload ->> '$.subtotal' AS DECIMAL(10, 2)) AS subtotal,
           try_cast(payload ->> '$.tax' AS DECIMAL(10, 2)) AS tax,
           try_cast(payload ->> '$.tip' AS DECIMAL(10, 2)) AS tip,
           try_cast(payload ->> '$.total' AS DECIMAL(10, 2)) AS total,
           lower(payload ->> '$.feedback_id') AS feedback_id,
           lower(payload ->> '$.customer_id') AS customer_id,
           try_cast(try_cast(payload ->> '$.rating' AS DECIMAL(18, 0)) AS INTEGER) AS rating,
           try_cast(try_cast(payload ->> '$.nps' AS DECIMAL(18, 0)) AS INTEGER) AS nps,
           payload ->> '$.comment' AS comment,
           try_cast(payload ->> '$.created_ts' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_ts
    FROM events LEFT JOIN field_flaws USING (line_no)
)
SELECT *,
       CASE WHEN NOT well_formed THEN 'bad_envelope'
            WHEN has_bad_value THEN 'bad_value'
            WHEN has_missing_value THEN 'missing_value'
            WHEN CASE event_type
                WHEN 'order_created' THEN service_type NOT IN ('dine_in', 'takeout', 'delivery')
                WHEN 'order_item_added' THEN unit_price <= 0 OR qty <= 0 OR extended_price < 0
                WHEN 'payment_captured' THEN amount <= 0
                WHEN 'feedback_submitted' THEN rating < 1 OR rating > 5 OR nps < 0 OR nps > 10
            END THEN 'failed_check' END AS flaw
FROM typed
