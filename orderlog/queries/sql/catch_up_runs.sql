WITH events AS MATERIALIZED (
    SELECT *, (row_number() OVER (ORDER BY line_no) - 1) // ((count(*) OVER () + 2) // 3) + 1 AS run_no
    FROM {{judged_feed_events}}
), runs AS (
    SELECT run_no, count(*) AS events_processed, max(line_no) AS last_line_no,
           string_agg(DISTINCT event_type, ',' ORDER BY event_type) FILTER (
               well_formed AND event_type NOT IN
                   ('order_created', 'order_item_added', 'payment_captured', 'feedback_submitted')
           ) AS unknown_types
    FROM events GROUP BY run_no
), dropped AS (
    SELECT coalesce((SELECT min(run_no) FROM runs WHERE last_line_no > line_no),
                    (SELECT max(run_no) FROM runs)) AS run_no
    FROM feed_lines ANTI JOIN events USING (line_no)
    WHERE starts_with(line, 'data: ')
), writes AS (
    SELECT order_id, 0 AS run_no, 1 AS strength, 0 AS line_no, total FROM order_headers
    UNION ALL
    SELECT order_id, run_no, 0, line_no, NULL FROM events
    WHERE reason IS NULL AND event_type = 'order_created'
    UNION ALL
    SELECT order_id, run_no, 2, line_no, total FROM events
    WHERE reason IS NULL AND event_type = 'payment_captured'
), states AS (
    SELECT r.run_no, total FROM runs r JOIN writes w ON w.run_no <= r.run_no
    QUALIFY row_number() OVER (PARTITION BY r.run_no, order_id ORDER BY strength DESC, line_no DESC) = 1
)
SELECT run_no, events_processed, last_line_no, (events_processed + 49) // 50 AS batches_processed,
       (SELECT count(*) FROM dropped WHERE run_no = r.run_no) AS dropped_lines,
       coalesce(unknown_types, '') AS unknown_types,
       (SELECT count(*) FROM states WHERE run_no = r.run_no) AS orders_after,
       (SELECT coalesce(sum(total), 0) FROM states WHERE run_no = r.run_no)::DECIMAL(20, 2) AS revenue_after
FROM runs r
