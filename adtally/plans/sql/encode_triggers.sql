SELECT seq, processing_id AS partition_key,
       to_base64(encode(json_object('processing_id_type', processing_id_type, 'processing_id', processing_id)::VARCHAR))
           AS data
FROM ${route_triggers}
