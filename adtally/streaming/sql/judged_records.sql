-- Every stream record with its own fault, and whether it or one before it in its batch has a fault.
WITH refresh_requests AS MATERIALIZED ${decoded_records},
faults AS (
    SELECT r.*, coalesce(r.error, CASE WHEN c.processing_id IS NOT NULL THEN 'key_collision' END) AS fault
    FROM refresh_requests r
    LEFT JOIN ${colliding_ids} c ON c.processing_id_type = r.processing_id_type AND c.processing_id = r.processing_id
)
SELECT *, count(fault) OVER (PARTITION BY batch_id ORDER BY pos) > 0 AS stopped FROM faults
