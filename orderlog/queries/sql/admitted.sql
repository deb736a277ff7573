-- Expects "arrivals", in the order of their column "arrival", and the stored rows as "log".
WITH kept AS (
    SELECT * FROM arrivals
    WHERE well_formed AND event_offset NOT IN (SELECT event_offset FROM log)
    QUALIFY row_number() OVER (PARTITION BY event_offset ORDER BY arrival) = 1
)
SELECT * FROM kept
WHERE event_id NOT IN (SELECT event_id FROM log)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
