SELECT sequence_number, count(*) AS n_deliveries, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM ${trigger_stream}
WHERE sequence_number IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
