SELECT * FROM ${refresh_flight_id}
WHERE flight_id IN (SELECT processing_id FROM refresh_requests WHERE processing_id_type = 'flight_id')
