-- The typed envelope of every event on a feed line.
WITH texts AS (
    SELECT line_no, run_id, received_at, line[7:] AS text
    FROM feed_lines
    WHERE starts_with(line, 'data: ')
)
SELECT * FROM {{envelopes}}
