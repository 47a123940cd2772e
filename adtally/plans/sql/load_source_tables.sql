WITH filled AS (
    SELECT 'raw_delivery' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM raw_delivery
    UNION ALL BY NAME
    SELECT 'import_metadata' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM import_metadata
    UNION ALL BY NAME
    SELECT 'maps' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM maps
    UNION ALL BY NAME
    SELECT 'alignment_conflicts' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM alignment_conflicts
    UNION ALL BY NAME
    SELECT 'calendar' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM calendar
    UNION ALL BY NAME
    SELECT 'import_records' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM import_records
    UNION ALL BY NAME
    SELECT 'delivery_by_flight_creative_day' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM delivery_by_flight_creative_day
)
SELECT table_name, column_name, n_rows, n_rows - n_filled AS n_nulls
FROM filled UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
