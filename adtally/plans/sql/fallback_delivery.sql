SELECT * FROM ${expected_delivery} WHERE creative_id IS NULL
