SELECT date_trunc('hour', arrived_at) AS hour_start, coalesce(processing_id_type, 'invalid') AS kind,
       count(*) AS n_records, count(DISTINCT processing_id) AS n_ids,
       count(*) FILTER (received_at > arrived_at + INTERVAL 1 HOUR) AS n_late
FROM ${decoded_records}
WHERE arrived_at IS NOT NULL
GROUP BY ALL
