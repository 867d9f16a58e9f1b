"""Readers: Parquet tables, delivered CSV exports and JDBC tables."""
