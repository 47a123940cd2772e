-- The requested flights that can be refreshed.
SELECT DISTINCT flight_id FROM ${applied_requests} WHERE processing_id_type = 'flight_id'
