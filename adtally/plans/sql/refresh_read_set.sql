WITH needed AS (
    SELECT b.processing_id_type, b.processing_id, f.* FROM ${map_date_bounds} b
    JOIN raw_delivery f ON CAST(f.placement_id AS VARCHAR) = b.vendor_id AND f.date BETWEEN b.min_date AND b.max_date
    UNION ALL
    SELECT r.processing_id_type, r.processing_id, f.* FROM ${requested_ids} r
    JOIN raw_delivery f ON f.import_record_id = r.import_record_id
),
written AS (
    SELECT processing_id_type, processing_id, count(*) AS n_rows FROM ${expected_delivery_by_request} GROUP BY ALL
)
SELECT processing_id_type, processing_id, import_record_id,
       count(*) AS n_facts, count(DISTINCT placement_id) AS n_placements,
       min(date) AS min_date, max(date) AS max_date, coalesce(max(n_rows), 0) AS n_expected
FROM needed LEFT JOIN written USING (processing_id_type, processing_id)
GROUP BY ALL
