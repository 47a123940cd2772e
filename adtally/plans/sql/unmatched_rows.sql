-- The stored rows that the flight requests do not replace.
SELECT * FROM delivery_by_flight_creative_day EXCEPT ALL SELECT * FROM ${matched_rows}
