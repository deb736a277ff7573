SELECT lag(event_offset) OVER in_order + 1 AS gap_start, event_offset - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_count, lag(ts) OVER in_order AS ts_before, ts AS ts_after
FROM events_raw
WINDOW in_order AS (ORDER BY event_offset)
QUALIFY missing_count > 0
