WITH counts AS (
    SELECT processing_id_type, processing_id, flight_id, count(*) AS n FROM ${expected_delivery_by_request} GROUP BY ALL
)
SELECT r.seq, coalesce(r.flight_id, c.flight_id) AS flight_id, r.perform_deletions, coalesce(c.n, 0) AS n_expected
FROM ${route_triggers} r
LEFT JOIN counts c USING (processing_id_type, processing_id)
WHERE r.perform_deletions OR c.n > 0
