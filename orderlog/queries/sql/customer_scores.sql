WITH emitted AS (
    SELECT event_type, lower(payload ->> '$.customer_id') AS customer_id,
           json_extract_string(payload, if(event_type LIKE 'loyalty%', '$.points', '$.nps')) AS score
    FROM {{readable_raw_log}}
    WHERE event_type IN ('loyalty_points_earned', 'feedback_submitted')
)
SELECT event_type, customer_id, count(*) AS event_count,
       (sum(try_cast(score AS INTEGER)) FILTER (regexp_full_match(score, '[+-]?\d+')))::BIGINT
           AS total_score
FROM emitted
WHERE customer_id IS NOT NULL
GROUP BY ALL
