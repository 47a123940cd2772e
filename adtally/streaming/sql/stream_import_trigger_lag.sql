WITH announced AS (
    SELECT TRY_CAST(processing_id AS BIGINT) AS id, arrived_at
    FROM ${decoded_records} WHERE processing_id_type = 'import_id'
)
SELECT i.id AS import_record_id, i.finished_at, count(a.id) AS n_triggers, min(a.arrived_at) AS first_trigger_at,
       (epoch_us(min(a.arrived_at)) - epoch_us(i.finished_at)) // 1000 AS lag_ms
FROM import_records i
LEFT JOIN announced a ON a.id = i.id AND a.arrived_at BETWEEN i.finished_at AND i.finished_at + INTERVAL 24 HOUR
WHERE i.vendor = 'doubleclick' AND i.status = 'COMPLETE' AND i.finished_at IS NOT NULL
GROUP BY i.id, i.finished_at
