SELECT time_bucket(INTERVAL 1 MINUTE, ingested_at) AS minute, count(*) AS events_per_minute
FROM events_raw
WHERE ingested_at + INTERVAL 1 HOUR > (SELECT max(ingested_at) FROM events_raw)
GROUP BY ALL
