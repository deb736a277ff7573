WITH events AS MATERIALIZED {{feed_events}}, known_orders AS (FROM order_headers)
SELECT * FROM {{judged}}
