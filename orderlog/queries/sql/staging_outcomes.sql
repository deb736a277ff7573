WITH pending AS (
    SELECT *, staging_id AS arrival,
           event_offset IS NOT NULL AND event_id IS NOT NULL
               AND event_type IS NOT NULL AND ts IS NOT NULL AS well_formed
    FROM event_staging
    WHERE processed IS NOT TRUE
), arrivals AS (FROM pending), log AS (FROM events_raw)
SELECT staging_id, event_offset,
       CASE WHEN NOT well_formed THEN 'incomplete'
            WHEN event_offset IN (SELECT event_offset FROM events_raw)
              OR staging_id > (SELECT min(staging_id) FROM pending
                               WHERE well_formed AND event_offset = p.event_offset)
                THEN 'known_offset'
            WHEN staging_id IN (SELECT staging_id FROM {{admitted}}) THEN 'loaded'
            ELSE 'known_id' END AS outcome
FROM pending p
