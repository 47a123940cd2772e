SELECT seq, processing_id_type, processing_id,
       CASE processing_id_type WHEN 'li_code' THEN substr(processing_id, 4) WHEN 'flight_id' THEN processing_id END
           AS flight_id,
       CASE processing_id_type WHEN 'import_id' THEN TRY_CAST(processing_id AS BIGINT) END AS import_record_id,
       processing_id_type <> 'import_id' AS perform_deletions
FROM refresh_requests
WHERE processing_id_type IN ('li_code', 'flight_id') AND processing_id IS NOT NULL
   OR processing_id_type = 'import_id' AND regexp_full_match(processing_id, '[0-9]{1,18}')
