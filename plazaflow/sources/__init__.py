"""Data sources and sinks: declared schemas, Parquet, catalog and JDBC tables, and scratch storage."""
