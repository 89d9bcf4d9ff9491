"""Structured Streaming jobs: clean tables from streams, incremental loads, live reports."""
