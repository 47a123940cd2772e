SELECT * FROM ${creative_delivery} ORDER BY date DESC, flight_id, creative_id, time_zone NULLS FIRST
