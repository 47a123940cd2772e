SELECT batch_id, pos, processing_id_type, processing_id, error FROM ${decoded_records}
