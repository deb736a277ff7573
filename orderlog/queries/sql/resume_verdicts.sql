WITH compared AS (
    SELECT e.*, stored.event_id AS stored_id,
           (SELECT coalesce(max(event_offset), 0) FROM events_raw) AS resume_offset
    FROM {{feed_events}} e LEFT JOIN events_raw stored USING (event_offset)
    WHERE well_formed
)
SELECT CASE WHEN event_offset > resume_offset THEN 'new'
            WHEN stored_id = event_id THEN 'stored'
            WHEN stored_id <> event_id THEN 'offset_reused'
            ELSE 'missed' END AS verdict,
       resume_offset, count(*) AS event_count, count(DISTINCT event_offset) AS distinct_offsets,
       min(line_no) AS first_line_no
FROM compared
GROUP BY ALL
