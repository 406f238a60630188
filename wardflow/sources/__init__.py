"""Readers and writers for Parquet tables, the admission topic and atomically published folders."""
