WITH new_log AS MATERIALIZED {{merged_raw_log}},
     new_orders AS MATERIALIZED {{merged_orders}},
     new_items AS MATERIALIZED {{merged_order_items}},
     new_payments AS MATERIALIZED {{merged_payments}}
SELECT * FROM (
    WITH events_raw AS (FROM new_log), order_headers AS (FROM new_orders),
         order_items AS (FROM new_items), payments AS (FROM new_payments),
         quality AS {{quality_counts}}, cleanup AS {{retention_outcome}}
    SELECT (SELECT count(*) FROM {{feed_events}}) AS events_processed,
           (SELECT count FROM quality WHERE check_name LIKE 'orphaned%') AS orphaned_order_items,
           (SELECT count FROM quality WHERE check_name LIKE 'payment%') AS payment_amount_mismatches,
           (SELECT count FROM quality WHERE check_name LIKE 'negative%') AS negative_amounts,
           *,
           (SELECT deleted_events FROM cleanup) AS deleted_events,
           (SELECT kept_events FROM cleanup) AS kept_events
    FROM {{ingest_health}}
)
