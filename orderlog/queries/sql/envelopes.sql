-- Expects a relation "texts" with a column "text"; its other columns are passed through.
WITH documents AS (
    SELECT * EXCLUDE (text), CASE WHEN json_valid(text) THEN text END AS doc FROM texts
), fields AS (
    SELECT * EXCLUDE (doc),
           CASE WHEN regexp_full_match(doc ->> '$.offset', '[+-]?\d+')
                THEN try_cast(doc ->> '$.offset' AS BIGINT) END AS event_offset,
           CASE WHEN regexp_full_match(doc ->> '$.event_id', '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
                THEN lower(doc ->> '$.event_id') END AS event_id,
           doc ->> '$.event_type' AS event_type,
           try_cast(doc ->> '$.ts' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ts,
           doc ->> '$.partition_key' AS partition_key,
           coalesce(nullif((doc -> '$.payload')::VARCHAR, 'null'), '{}') AS payload
    FROM documents
    WHERE json_type(doc) = 'OBJECT' AND len(json_keys(doc)) > 0
)
SELECT *,
       event_offset IS NOT NULL AND event_id IS NOT NULL
           AND event_type IS NOT NULL AND ts IS NOT NULL AS well_formed
FROM fields
