SELECT * FROM ${tombstone_missing} ANTI JOIN ${expected_delivery} USING (flight_id)
