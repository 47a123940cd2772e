SELECT * FROM maps
WHERE substr(li_code, 4) IN (SELECT processing_id FROM refresh_requests WHERE processing_id_type = 'flight_id')
