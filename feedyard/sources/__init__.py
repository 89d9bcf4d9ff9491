"""Readers and writers: Parquet tables, landed topics, streams, CSV, JDBC, brokers."""
