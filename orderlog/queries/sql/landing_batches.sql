WITH events AS MATERIALIZED {{feed_events}}, batched AS (
    SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY line_no) + 49) // 50 AS batch_no
    FROM {{validated}}
)
SELECT run_id, batch_no, count(*) AS event_count,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(flaw) AS bad_events,
       if(bad_events = 0, 'committed', 'rolled_back') AS status,
       if(bad_events = 0, event_count, 0) AS landed_events
FROM batched
GROUP BY run_id, batch_no
