WITH accepted AS MATERIALIZED (FROM {{judged_feed_events}} WHERE reason IS NULL),
     known_orders AS (FROM order_headers)
SELECT * FROM {{folded_orders}}
