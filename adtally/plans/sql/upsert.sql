SELECT * FROM ${unmatched_rows} UNION ALL SELECT * FROM ${refreshed_rows}
