"""I/O for Parquet tables, keyed tables, scratch space and sample data."""
