"""Readers and writers: declared schemas, Parquet layers, CSV interchange,
JDBC extraction, dated archives and catalog publishing."""
