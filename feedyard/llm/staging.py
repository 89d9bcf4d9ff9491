"""Storing intermediate tables so that a lost executor re-reads them instead of recomputing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedyard.session import new_run_dir


def stage(rows: DataFrame, job: str) -> DataFrame:
    """Writes ``rows`` under the shared checkpoint folder and reads them back, empty or not."""
    path = new_run_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
