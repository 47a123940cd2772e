WITH trigger_batches AS MATERIALIZED ${event_batches}
SELECT batch_id, pos, sequence_number, partition_key, arrived_at, data, processing_id_type, processing_id, error
FROM ${trigger_stream} JOIN ${decode_triggers} USING (batch_id, pos)
UNION ALL BY NAME
SELECT batch_id, 'bad_event' AS error FROM trigger_batches WHERE records IS NULL
