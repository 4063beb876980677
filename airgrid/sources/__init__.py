"""Readers and writers: Parquet tables, CSV exports, stored lookup tables, JDBC."""
