SELECT * EXCLUDE (ingested_at, ingested_by)
FROM {{readable_raw_log}}
WHERE (payload ->> '$.method') = 'charge_card'
  AND json_type(payload, '$.tip') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND try_cast(payload ->> '$.tip' AS DOUBLE) = 0
