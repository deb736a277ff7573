WITH events AS MATERIALIZED {{feed_events}},
     known_orders AS (FROM order_headers WHERE false),
     accepted AS MATERIALIZED (FROM {{judged}} WHERE reason IS NULL),
     new_orders AS MATERIALIZED {{folded_orders}}
SELECT * FROM (WITH order_headers AS (FROM new_orders) FROM {{hourly_sales}})
