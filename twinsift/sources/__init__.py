"""Readers and writers for Parquet tables, text files and job outputs."""
