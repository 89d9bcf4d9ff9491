"""A monitor of the streams: what arrived in each hour, what was read twice and what was malformed.

Each record and each post key counts when it is first seen in its hour.  What has been seen is kept as
state for good, so a row counts in its own hour however late it is read; on a large cluster, let Spark keep
its state in RocksDB.  A batch writes what it adds to the counts, and the report is the sum.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedyard.operators.quality import check_envelopes
from feedyard.sources.streams import read_stream_rows
from feedyard.streaming.reports import one_attempt_per_batch, write_batches

COUNTS = ("rows_read", "records", "malformed", "post_keys")


def _counting(df: DataFrame, **counted) -> DataFrame:
    return df.select("read_from", "hour", *[counted.get(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTS])


def health_changes(rows: DataFrame) -> DataFrame:
    """What each of the stream rows adds to the counts of its hour; ``read_from`` names the stream it was read from."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("arrival_time") / 3600) * 3600)
    rows = rows.withColumn("hour", hour)
    record = F.struct("shard_id", "sequence_number", F.lit(None).cast("bigint").alias("key"))
    post = F.struct(F.lit(None).cast("string").alias("shard_id"), F.lit(None).cast("string").alias("sequence_number"), "key")
    seen = F.when(F.col("reason").isNull(), F.array(record, post)).otherwise(F.array(record))
    firsts = (check_envelopes(rows).select("read_from", "hour", "reason", F.explode(seen).alias("seen"))
              .select("read_from", "hour", "reason", "seen.*")
              .dropDuplicates(["read_from", "hour", "shard_id", "sequence_number", "key"]))
    is_post = F.col("key").isNotNull()
    return _counting(rows, rows_read=F.lit(1)).unionByName(
        _counting(firsts, records=~is_post, malformed=~is_post & F.col("reason").isNotNull(), post_keys=is_post))


def run_feed_health(spark: SparkSession, sources: Mapping[str, str], out: str, checkpoint: str,
                    source_format: str = "parquet", options: dict[str, str] | None = None,
                    interval: str | None = None) -> StreamingQuery:
    """Counts what arrives on the streams (feed name -> where it is read).

    Without ``interval`` this handles what is there and stops; with one it runs on until stopped.
    """
    rows = reduce(DataFrame.unionByName, [
        read_stream_rows(spark, source, source_format, options).withColumn("read_from", F.lit(feed))
        for feed, source in sources.items()])
    return write_batches(health_changes(rows), out, checkpoint, "append", _summed, interval)


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("read_from", "hour").agg(*[F.sum(c).alias(c) for c in COUNTS])


def current_feed_health(spark: SparkSession, out: str) -> DataFrame:
    """The counts of each feed and hour as of the last finished batch."""
    return _summed(one_attempt_per_batch(spark.read.parquet(out))).withColumnRenamed("read_from", "feed")
