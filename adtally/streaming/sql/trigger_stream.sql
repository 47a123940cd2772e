SELECT batch_id, pos::INTEGER AS pos, received_at,
       record.sequence_number, record.partition_key, record.arrived_at, record.data
FROM (
    SELECT batch_id, received_at, unnest(records) AS record, unnest(range(len(records))) AS pos FROM trigger_batches
)
