WITH refresh_requests AS MATERIALIZED ${decoded_records}
SELECT * FROM ${apply_trigger_batch}
