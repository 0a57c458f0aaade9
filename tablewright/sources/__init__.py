"""Readers and writers: Parquet tables, CSV files, file listings and catalog objects."""
