WITH counted AS MATERIALIZED ${counted_facts},
ids AS MATERIALIZED ${requested_ids},
scoped AS (
    SELECT processing_id_type, processing_id, f.* FROM counted f
    JOIN ids r ON r.processing_id_type = 'li_code' AND r.processing_id = f.li_code
    UNION ALL
    SELECT processing_id_type, processing_id, f.* FROM counted f
    JOIN ids r ON r.processing_id_type = 'flight_id' AND r.processing_id = substr(f.li_code, 4)
    UNION ALL
    SELECT processing_id_type, processing_id, f.* FROM counted f
    JOIN ids r ON r.import_record_id = f.import_record_id
)
SELECT processing_id_type, processing_id,
       date, substr(li_code, 4) AS flight_id, CAST(creative_rtb_id AS VARCHAR) AS creative_id,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, 'doubleclick' AS provider, time_zone,
       TIMESTAMP '2025-08-01' AS updated_at, false AS is_deleted
FROM scoped
GROUP BY processing_id_type, processing_id, date, li_code, creative_rtb_id, time_zone
