SELECT * REPLACE (TIMESTAMP '2025-08-01' AS updated_at, true AS is_deleted) FROM ${stale_rows}
