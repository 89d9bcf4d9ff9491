"""Reports, the scheduled batch run, ingestion and one runnable job per query."""
