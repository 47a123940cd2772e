WITH merged_facts AS MATERIALIZED ${merge_late_delivery},
refresh_requests AS MATERIALIZED (
    SELECT DISTINCT 0 AS seq, 'flight_id' AS processing_id_type, substr(m.li_code, 4) AS processing_id
    FROM ${complete_late_facts} f
    JOIN ${active_maps} m
      ON m.vendor_id = CAST(f.placement_id AS VARCHAR) AND f.date BETWEEN m.date_start AND m.date_end
)
SELECT * FROM (WITH raw_delivery AS (SELECT * FROM merged_facts) SELECT * FROM ${apply_trigger_batch})
