"""Readers and writers: Parquet tables, text files and JSON hand-off files."""
