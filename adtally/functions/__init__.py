"""Column expressions based on Spark's built-in functions, with no row-at-a-time Python UDFs."""
