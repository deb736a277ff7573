WITH new_feedback AS MATERIALIZED {{merged_feedback}}
SELECT * FROM (WITH feedback AS (FROM new_feedback) FROM {{satisfaction_summary}})
