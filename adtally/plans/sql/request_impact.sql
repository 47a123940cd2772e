WITH expected AS MATERIALIZED (
    SELECT processing_id_type AS id_type, processing_id AS id,
           json_array(date, flight_id, creative_id, provider, time_zone)::VARCHAR AS key
    FROM ${expected_delivery_by_request}
),
stored_rows AS MATERIALIZED (
    SELECT *, json_array(date, flight_id, creative_id, provider, time_zone)::VARCHAR AS key
    FROM delivery_by_flight_creative_day
),
counts AS (
    SELECT r.processing_id_type, r.processing_id, r.flight_id,
           count(e.key) > count(DISTINCT e.key) AS fails,
           count(e.key) AS n_expected,
           count(e.key) FILTER (e.key IN (SELECT key FROM stored_rows)) AS n_stored,
           list(e.key) AS expected_keys
    FROM ${requested_ids} r
    LEFT JOIN expected e ON e.id_type = r.processing_id_type AND e.id = r.processing_id
    GROUP BY r.processing_id_type, r.processing_id, r.flight_id
)
SELECT processing_id_type, processing_id, fails,
       CASE WHEN fails THEN 0 ELSE n_expected - n_stored END AS n_added,
       CASE WHEN fails THEN 0 ELSE n_stored END AS n_replaced,
       count(s.key) FILTER (NOT fails AND NOT list_contains(expected_keys, s.key)) AS n_tombstoned
FROM counts c
LEFT JOIN stored_rows s ON s.flight_id = c.flight_id AND s.provider = 'doubleclick' AND s.is_deleted = false
GROUP BY processing_id_type, processing_id, fails, n_expected, n_stored
