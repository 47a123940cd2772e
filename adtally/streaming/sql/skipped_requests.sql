SELECT row_number() OVER (ORDER BY max(record.seq)) AS seq, processing_id_type, processing_id
FROM ${reject_triggers} JOIN ${decoded_records} record USING (batch_id, pos)
WHERE resend
GROUP BY processing_id_type, processing_id
