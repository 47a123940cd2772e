-- Each fact once per metadata row of its import.
SELECT f.*, i.report_time_zone AS time_zone, CAST(f.placement_id AS VARCHAR) AS vendor_id
FROM raw_delivery f
JOIN import_metadata i ON i.import_record_id = f.import_record_id
