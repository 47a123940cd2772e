SELECT * FROM ${unmatched_rows} SEMI JOIN ${refreshed_flights} USING (flight_id) WHERE provider = 'doubleclick'
