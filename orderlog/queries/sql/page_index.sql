WITH paged AS (
    SELECT *, (row_number() OVER (ORDER BY event_offset) + 999) // 1000 AS page_no
    FROM events_raw
    WHERE event_offset > 0
)
SELECT page_no, lag(max(event_offset), 1, 0) OVER (ORDER BY page_no) AS since,
       max(event_offset) AS next_since, count(*) AS event_count, min(ts) AS min_ts, max(ts) AS max_ts
FROM paged
GROUP BY page_no
