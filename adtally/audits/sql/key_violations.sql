SELECT source, date, flight_id, creative_id, provider, time_zone, count(*) AS n_rows
FROM (
    SELECT 'stored' AS source, * FROM delivery_by_flight_creative_day
    UNION ALL
    SELECT 'expected', * FROM ${expected_delivery}
)
GROUP BY ALL
HAVING count(*) > 1
