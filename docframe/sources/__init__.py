"""Readers and writers: CSV files, JDBC tables, JSON documents, Parquet collections."""
