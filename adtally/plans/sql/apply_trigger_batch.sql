-- A key keeps its last version. That becomes a tombstone if a later request sweeps its flight.
WITH applied AS MATERIALIZED ${applied_requests},
versions AS (
    SELECT *, NULL::BIGINT AS seq FROM delivery_by_flight_creative_day
    UNION ALL
    SELECT e.* EXCLUDE (processing_id_type, processing_id), r.seq
    FROM ${expected_delivery_by_request} e
    JOIN applied r USING (processing_id_type, processing_id)
),
last_versions AS (
    SELECT * FROM versions
    QUALIFY rank() OVER (
        PARTITION BY date, flight_id, creative_id, provider, time_zone ORDER BY seq DESC NULLS LAST
    ) = 1
),
marked AS (
    SELECT v.*, v.provider = 'doubleclick' AND EXISTS (
               SELECT 1 FROM applied r WHERE r.flight_id = v.flight_id AND (v.seq IS NULL OR r.seq > v.seq)
           ) AS swept
    FROM last_versions v
)
SELECT date, flight_id, creative_id, impressions, clicks, provider, time_zone,
       CASE WHEN swept THEN TIMESTAMP '2025-08-01' ELSE updated_at END AS updated_at,
       CASE WHEN swept THEN true ELSE is_deleted END AS is_deleted
FROM marked
