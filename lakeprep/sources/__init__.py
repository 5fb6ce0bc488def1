"""Readers: Parquet tables, staged log records, delimited feed files, file listings."""
