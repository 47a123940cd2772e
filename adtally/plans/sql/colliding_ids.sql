-- The requested ids whose expected rows repeat a report key.
SELECT DISTINCT processing_id_type, processing_id
FROM ${expected_delivery_by_request}
GROUP BY processing_id_type, processing_id, date, flight_id, creative_id, time_zone
HAVING count(*) > 1
