SELECT * EXCLUDE (updated_at, is_deleted) FROM ${expected_delivery}
