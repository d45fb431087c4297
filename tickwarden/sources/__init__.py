"""Data sources and sinks: table definitions, Parquet storage and rule files."""
