SELECT * FROM delivery_by_flight_creative_day
WHERE provider = 'doubleclick' AND flight_id IN (SELECT flight_id FROM ${route_triggers})
