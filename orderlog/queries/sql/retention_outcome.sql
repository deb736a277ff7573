WITH dated AS (
    SELECT ingested_at, max(ingested_at) OVER () - INTERVAL 168 HOURS AS cut FROM events_raw
)
SELECT max(cut) AS cutoff, count(*) FILTER (ingested_at < cut) AS deleted_events,
       count(*) - deleted_events AS kept_events,
       min(ingested_at) FILTER (ingested_at >= cut) AS oldest_kept
FROM dated
