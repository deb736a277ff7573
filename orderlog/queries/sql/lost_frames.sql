WITH delivered AS MATERIALIZED (FROM {{feed_events}} WHERE well_formed),
     frames AS (
    SELECT line_no, run_id,
           CASE WHEN regexp_full_match(line, 'id: [0-9]{1,18}') THEN line[5:]::BIGINT END
               AS announced_offset
    FROM feed_lines
    WHERE starts_with(line, 'id: ')
)
SELECT line_no, run_id, announced_offset,
       EXISTS (FROM delivered WHERE event_offset = announced_offset) AS seen_elsewhere
FROM frames
WHERE line_no NOT IN (SELECT f.line_no FROM delivered d
                      ASOF JOIN frames f ON d.run_id = f.run_id AND d.line_no > f.line_no)
