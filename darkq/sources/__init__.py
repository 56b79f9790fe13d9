"""Readers and writers: Parquet tables, capture files and CSV reports."""
