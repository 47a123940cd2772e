WITH judged_facts AS MATERIALIZED (
    SELECT *, import_record_id IN (SELECT id FROM import_records WHERE status = 'FAILED') AS failed FROM raw_delivery
),
refresh_requests AS MATERIALIZED (
    SELECT DISTINCT 0 AS seq, 'flight_id' AS processing_id_type, substr(m.li_code, 4) AS processing_id
    FROM judged_facts f
    JOIN ${active_maps} m
      ON m.vendor_id = CAST(f.placement_id AS VARCHAR) AND f.date BETWEEN m.date_start AND m.date_end
    WHERE f.failed
)
SELECT * FROM (
    WITH raw_delivery AS (SELECT * EXCLUDE (failed) FROM judged_facts WHERE NOT failed)
    SELECT * FROM ${apply_trigger_batch}
)
