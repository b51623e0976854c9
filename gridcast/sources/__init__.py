"""Readers and writers for Parquet tables, CSV files, catalog tables and upsert tables."""
