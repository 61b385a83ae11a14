"""Readers and writers: Parquet record tables, CSV files and CSV line tables."""
