WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY event_type) AS of_type
    FROM {{readable_raw_log}}
    WHERE json_type(payload) = 'OBJECT'
)
SELECT event_type, entry.key AS field,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type) END AS value_kind,
       count(*) AS event_count, min(event_offset) AS first_offset, max(event_offset) AS last_offset,
       100 * count(*) / max(of_type) AS share
FROM objects, LATERAL json_each(payload) entry
GROUP BY ALL
