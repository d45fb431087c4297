"""Column expressions based on Spark built-in functions, usable in batch and streaming queries."""
