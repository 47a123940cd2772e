-- Every event with its records, which are null if it is bad. A repeated key is not told apart here.
WITH listed AS MATERIALIZED (
    SELECT batch_id, received_at,
           CASE WHEN TRY(json_type(body, '$.Records')) = 'ARRAY'
                THEN TRY(json_extract(body, '$.Records[*]')) END AS elements
    FROM trigger_events
)
SELECT batch_id, received_at, list_transform(elements, lambda e: {
    sequence_number: CASE WHEN json_type(e, '$.stream.sequenceNumber') = 'VARCHAR' THEN e ->> '$.stream.sequenceNumber' END,
    partition_key: CASE WHEN json_type(e, '$.stream.partitionKey') = 'VARCHAR' THEN e ->> '$.stream.partitionKey' END,
    arrived_at: CASE WHEN json_type(e, '$.stream.approximateArrivalTimestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                      AND TRY_CAST(e ->> '$.stream.approximateArrivalTimestamp' AS DOUBLE) BETWEEN 0 AND 4e9
                     THEN epoch_ms(round((e ->> '$.stream.approximateArrivalTimestamp')::DOUBLE * 1000)::BIGINT) END,
    data: CASE WHEN json_type(e, '$.stream.data') = 'VARCHAR' THEN e ->> '$.stream.data' END
}) AS records
FROM listed
