-- The same as refreshing every flight that is stored or mapped.
WITH refresh_requests AS (
    SELECT 0 AS seq, 'flight_id' AS processing_id_type, flight_id AS processing_id
    FROM (SELECT flight_id FROM delivery_by_flight_creative_day UNION SELECT substr(li_code, 4) FROM maps)
)
SELECT * FROM ${apply_trigger_batch}
