"""De-duplication and keyed merges of landed deliveries.

Both pick one row per key with an aggregation (``max_by`` over a struct), which
Spark evaluates partially before the shuffle; a key delivered very many times
therefore reaches its final task as one row per map task, never as one group.

A merged table never changes a file.  Each merge writes the buckets it touches to a new folder
``rows/merge=<id>/bucket=<b>`` and then one small file under ``versions/`` that names the newest folder of
every bucket.  That file appears whole or not at all, so readers see the table before a merge or after
it, and a merge that stopped halfway leaves only files that nobody reads.  Old folders stay until
someone removes them, and merges into one table must not run at the same time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from feedyard.session import shared_root


def dedupe_deliveries(raw: DataFrame,
                      keys: Sequence[str] = ("topic_partition", "record_offset")) -> DataFrame:
    """One row per ``keys``; rows sharing the keys are copies of one delivery."""
    return raw.dropDuplicates(list(keys))


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """For each non-NULL ``key``, the row that is greatest in ``order`` (compared in turn)."""
    others = [c for c in df.columns if c != key]
    picked = (df.where(F.col(key).isNotNull())
                .groupBy(key)
                .agg(F.max_by(F.struct(*[F.col(c) for c in others]),
                              F.struct(*[F.col(c) for c in order])).alias("_row")))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def _newest_buckets(spark: SparkSession, table: str) -> list:
    """Where each bucket's rows lie by the newest version; empty if no merge was ever finished."""
    try:
        versions = spark.read.parquet(f"{table}/versions")
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return []
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest).collect()  # one row for each bucket


def _rows_of(spark: SparkSession, table: str, buckets: list) -> DataFrame:
    """The rows of the given buckets; only the folders that hold them are read."""
    columns = T.StructType.fromJson(json.loads(buckets[0].columns))
    paths = [f"{table}/rows/merge={b.merge}/bucket={b.bucket}" for b in buckets if b.n_rows]
    return spark.read.schema(columns).parquet(*paths) if paths else spark.createDataFrame([], columns)


def _refuse_other_layouts(spark: SparkSession, table: str) -> None:
    """Raises if ``table`` holds files other than those of merges that never finished."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table).select("path")
        foreign = files.where(~F.contains("path", F.lit("/rows/merge="))).limit(1).collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return
    if foreign:
        raise ValueError(f"{table} is not a table that a merge made; it was left as it is")


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a table that :func:`upsert_latest` keeps, as its last finished merge left them."""
    buckets = _newest_buckets(spark, table.rstrip("/"))
    if not buckets:
        raise ValueError(f"no merge into {table} was ever finished")
    return _rows_of(spark, table.rstrip("/"), buckets)


def upsert_latest(spark: SparkSession, table: str, updates: DataFrame, key: str, order: Sequence[str],
                  bucket_rows: int = 1_000_000) -> DataFrame:
    """Merges ``updates`` into the table at ``table``, keyed by ``key``; returns the table after the merge.

    For each key, the row that is greatest in ``order`` stays, so rerunning a merge or merging an older
    delivery late changes nothing.  Rows with a NULL key are left out.

    Rows lie in buckets by a hash of the key, about ``bucket_rows`` in each.  Only buckets that get updates
    are read and written anew.  A table that has outgrown its buckets twice over gets more of them.
    A folder that holds anything else raises and stays as it is.
    """
    table = table.rstrip("/")
    known = _newest_buckets(spark, table)
    if not known:
        _refuse_other_layouts(spark, table)
    shared_root(spark)  # a checkpoint needs the shared folder
    latest = latest_per_key(updates, key, order).checkpoint()
    total = latest.count() + sum(b.n_rows for b in known)
    count = len(known)
    if not known or total > 2 * bucket_rows * count:
        count = max(1, -(-total // bucket_rows))
    bucket = F.pmod(F.xxhash64(key), F.lit(count)).cast("int").alias("bucket")
    touched = {r.bucket for r in latest.select(bucket).distinct().collect()}  # numbers below ``count``
    stale = [b for b in known if count != len(known) or b.bucket in touched]
    if stale:
        latest = latest_per_key(_rows_of(spark, table, stale).unionByName(latest), key, order)

    merge = uuid.uuid4().hex
    written = f"{table}/rows/merge={merge}"
    columns = latest.schema
    # Buckets that meet in one partition, or are large, are split over tasks by their bytes.
    latest.select("*", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(written)
    sizes = (spark.read.schema(T.StructType([*columns, T.StructField("bucket", T.IntegerType())])).parquet(written)
             .groupBy("bucket").count().collect())
    buckets = {b: (merge, 0) for b in range(count)}
    if count == len(known):
        buckets |= {b.bucket: (b.merge, b.n_rows) for b in known}
    buckets |= {b: (merge, n) for b, n in sizes}
    version = known[0].version + 1 if known else 1
    _publish(spark, table, [(version, b, *where, columns.json()) for b, where in buckets.items()])
    return read_merged(spark, table)


def _publish(spark: SparkSession, table: str, buckets: list[tuple]) -> None:
    """Makes a merge visible: a single file with one row for each bucket."""
    (spark.createDataFrame(buckets, "version long, bucket int, merge string, n_rows long, columns string")
     .coalesce(1).write.mode("append").parquet(f"{table}/versions"))
