-- The raw log with unreadable payloads as null.
SELECT * REPLACE (CASE WHEN json_valid(payload) THEN payload END AS payload) FROM events_raw
