WITH good AS MATERIALIZED (SELECT * FROM ${judged_records} WHERE NOT stopped)
SELECT * FROM (WITH refresh_requests AS (SELECT * FROM good) SELECT * FROM ${apply_trigger_batch})
