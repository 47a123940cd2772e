WITH picked AS (SELECT * FROM refresh_requests WHERE processing_id_type = 'flight_id')
SELECT * FROM (WITH refresh_requests AS (SELECT * FROM picked) SELECT * FROM ${apply_trigger_batch})
