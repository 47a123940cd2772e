"""Small test cases with hand-computed results. Each module maps query names to input tables and expected rows."""
