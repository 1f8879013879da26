"""Readers and writers: Parquet tables, JSON responses, web pages, CSV files and JDBC."""
