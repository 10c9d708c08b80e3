"""Readers and writers: Parquet tables, CSV exports, ZIP drops and input checks."""
