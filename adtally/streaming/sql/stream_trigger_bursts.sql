WITH paused AS (
    SELECT *, arrived_at > lag(arrived_at) OVER per_id + INTERVAL 10 MINUTE AS after_pause
    FROM ${decoded_records}
    WHERE error IS NULL AND arrived_at IS NOT NULL
    WINDOW per_id AS (PARTITION BY processing_id_type, processing_id ORDER BY arrived_at)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER per_id AS burst
    FROM paused
    WINDOW per_id AS (PARTITION BY processing_id_type, processing_id ORDER BY arrived_at)
)
SELECT processing_id_type, processing_id, min(arrived_at) AS first_at, max(arrived_at) AS last_at, count(*) AS n_records
FROM numbered
GROUP BY processing_id_type, processing_id, burst
