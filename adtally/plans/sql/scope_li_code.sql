SELECT * FROM maps
WHERE li_code IN (SELECT processing_id FROM refresh_requests WHERE processing_id_type = 'li_code')
