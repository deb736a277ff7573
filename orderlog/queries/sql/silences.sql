SELECT lag(ingested_at) OVER (ORDER BY ingested_at) AS silent_from, ingested_at AS resumed_at,
       (epoch_us(resumed_at) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM events_raw
WHERE ingested_at IS NOT NULL
QUALIFY silent_seconds > 300
