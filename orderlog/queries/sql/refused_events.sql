SELECT line_no, event_type, reason FROM {{judged_feed_events}} WHERE reason IS NOT NULL
