"""Reading the Parquet tables that hold sources, landed topics and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads ``<root>/<name>.parquet``; Catalyst prunes its columns and pushes filters down."""
    return spark.read.parquet(table_path(root, name))


def _schema_path(path: str) -> str:
    return f"{path.rstrip('/')}/_schema"


def keep_schema(df: DataFrame, path: str) -> None:
    """Stores the columns of ``df`` beside the table at ``path``, as an empty table of their own."""
    spark = df.sparkSession
    spark.createDataFrame([], df.schema).coalesce(1).write.mode("ignore").parquet(_schema_path(path))


def write_partitioned(df: DataFrame, path: str, *by: str) -> None:
    """Writes ``df`` to the new folder ``path``; its columns are known even if it has no rows."""
    df.write.partitionBy(*by).parquet(path)
    keep_schema(df, path)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Reads a table whose columns were stored with it, empty or not."""
    return spark.read.schema(spark.read.parquet(_schema_path(path)).schema).parquet(path)


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path``, usable as a file-stream source path.

    File stream sources take folders or globs; a glob also matches a table
    stored as a single file.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"
