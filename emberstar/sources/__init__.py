"""Readers: CSV and JSON landing files, partitioned Parquet, tables and the feed."""
