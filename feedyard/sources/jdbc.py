"""Relational source tables read as parallel range scans over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.feeds import Feed
from feedyard.sources.ranges import balanced_ranges, range_predicates


def quoted(spark: SparkSession, url: str, name: str) -> str:
    """A column name quoted as its database asks."""
    return spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(name)


def bounds_query(spark: SparkSession, url: str, table: str, key: str) -> str:
    """The query for a table's smallest and largest key, quoted as its database asks."""
    name = quoted(spark, url, key)
    return f"(SELECT MIN({name}) AS lo, MAX({name}) AS hi FROM {table}) b"


def read_properties(properties: dict[str, str] | None) -> dict[str, str]:
    """Connection properties under which times without a zone stay as they are."""
    return {"preferTimestampNTZ": "true", **(properties or {})}


def read_source_table(spark: SparkSession, url: str, table: str, feed: Feed,
                      key: str | None = None, bounds: tuple[int, int] | None = None,
                      partitions: int = 64, properties: dict[str, str] | None = None) -> DataFrame:
    """Reads a source table with ``partitions`` parallel range queries on its key.

    ``bounds`` are the smallest and largest key; when omitted one aggregate
    query fetches them (a single row).  Only the feed's fields are selected,
    and the database evaluates the range predicates.
    """
    props = read_properties(properties)
    key = key or feed.key
    if bounds is None:
        row = spark.read.jdbc(url, bounds_query(spark, url, table, key), properties=props).first()
        bounds = (int(row["lo"] or 0), int(row["hi"] or 0))
    lo, hi = bounds
    df = spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, partitions), properties=props)
    return df.select(*[F.col(f) for f in feed.fields])


def read_balanced(spark: SparkSession, url: str, table: str, feed: Feed, partitions: int = 64,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Reads a source table in key ranges of equal row counts, one task for each.

    The keys alone are read first, to find the ranges.  Use this where gaps in the keys would leave most
    rows to a few of the equally wide ranges of :func:`read_source_table`.
    """
    keys = read_source_table(spark, url, table, feed, partitions=partitions, properties=properties)
    ranges = balanced_ranges(keys, feed.key, partitions)
    if not ranges:
        return keys
    rows = spark.read.jdbc(url, table, predicates=range_predicates(quoted(spark, url, feed.key), ranges),
                           properties=read_properties(properties))
    return rows.select(*feed.fields)
