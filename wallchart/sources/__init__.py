"""Readers and writers: Parquet tables, the store, uploads, CSV sheets and JDBC."""
