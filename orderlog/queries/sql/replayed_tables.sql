WITH events AS (
    SELECT event_offset AS line_no, ingested_at AS received_at, event_type, payload,
           true AS well_formed
    FROM {{readable_raw_log}}
), known_orders AS (FROM order_headers WHERE false),
   verdicts AS MATERIALIZED {{judged}},
   accepted AS (FROM verdicts WHERE reason IS NULL),
   rebuilt(table_name, event_type, row_count, money) AS (
    SELECT 'order_headers', 'order_created', count(*), sum(total) FROM {{folded_orders}}
    UNION ALL
    SELECT 'order_items', 'order_item_added', count(*), sum(price)
    FROM (SELECT arg_min(extended_price, line_no) AS price FROM accepted
          WHERE event_type = 'order_item_added' GROUP BY order_item_id)
    UNION ALL
    SELECT 'payments', 'payment_captured', count(*), sum(paid)
    FROM (SELECT arg_min(amount, line_no) AS paid FROM accepted
          WHERE event_type = 'payment_captured' GROUP BY payment_id)
    UNION ALL
    SELECT 'feedback', 'feedback_submitted', count(DISTINCT feedback_id), NULL
    FROM accepted WHERE event_type = 'feedback_submitted'
)
SELECT table_name, count(line_no) AS events_read, count(reason) AS events_refused, row_count,
       money::DECIMAL(20, 2) AS money
FROM rebuilt LEFT JOIN verdicts USING (event_type)
GROUP BY ALL
