-- What the flight requests write.
SELECT * FROM ${expected_delivery} SEMI JOIN ${refreshed_flights} USING (flight_id)
