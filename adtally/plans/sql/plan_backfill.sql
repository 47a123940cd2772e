WITH imported AS (
    SELECT substr(m.li_code, 4) AS flight_id, max(i.imported_at) AS last_imported_at
    FROM raw_delivery f
    JOIN import_metadata i ON i.import_record_id = f.import_record_id
    JOIN ${active_maps} m
      ON m.vendor_id = CAST(f.placement_id AS VARCHAR) AND f.date BETWEEN m.date_start AND m.date_end
    WHERE i.imported_at IS NOT NULL
    GROUP BY ALL
),
updated AS (
    SELECT flight_id, max(updated_at) AS last_updated_at
    FROM delivery_by_flight_creative_day WHERE provider = 'doubleclick' GROUP BY ALL
)
SELECT * FROM imported LEFT JOIN updated USING (flight_id)
WHERE last_updated_at IS NULL OR last_updated_at < last_imported_at
