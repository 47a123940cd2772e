SELECT 'raw_delivery' AS table_name, count(*) AS n_rows FROM raw_delivery
UNION ALL SELECT 'import_metadata', count(*) FROM import_metadata
UNION ALL SELECT 'maps', count(*) FROM maps
UNION ALL SELECT 'alignment_conflicts', count(*) FROM alignment_conflicts
UNION ALL SELECT 'calendar', count(*) FROM calendar
UNION ALL SELECT 'delivery_by_flight_creative_day', count(*) FROM delivery_by_flight_creative_day
