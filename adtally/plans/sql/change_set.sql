SELECT 'inserted' AS action, * FROM ${refreshed_rows}
UNION ALL BY NAME
SELECT 'deleted' AS action, date, flight_id, creative_id FROM ${stale_rows}
