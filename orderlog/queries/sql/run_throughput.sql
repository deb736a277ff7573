SELECT l.run_id, count(e.line_no) AS events_processed,
       (epoch_us(max(l.received_at)) - epoch_us(min(l.received_at))) / 1e6 AS execution_time_seconds,
       if(execution_time_seconds = 0, 0, events_processed / execution_time_seconds) AS events_per_second,
       (events_processed + 49) // 50 AS batches_processed
FROM feed_lines l LEFT JOIN {{feed_events}} e ON e.line_no = l.line_no
GROUP BY l.run_id
