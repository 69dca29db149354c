"""Column expressions: month buckets, quantities and flows."""
