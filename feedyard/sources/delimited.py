"""Delimited text with a header, read back with every column as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Quote with '"' and double embedded quotes; keep blanks at both ends of a value.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "error") -> str:
    """Writes ``df`` as delimited text files with a header line, quoting as needed."""
    df.write.mode(mode).options(sep=sep, quoteAll="false", **_CSV_OPTIONS).csv(path)
    return path


def read_delimited(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                   sep: str = ",", header: bool = True) -> DataFrame:
    """Reads delimited text with a header, every column as text.

    With ``columns`` the schema is declared and no inference or header pass is
    needed; quoted values may span lines.
    """
    reader = spark.read.options(sep=sep, multiLine="true", **{
        **_CSV_OPTIONS, "header": "true" if header else "false"})
    if columns is not None:
        reader = reader.schema(T.StructType(
            [T.StructField(c, T.StringType(), True) for c in columns]))
    return reader.csv(path)
