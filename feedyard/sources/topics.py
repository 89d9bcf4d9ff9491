"""Landed topics: records of one feed as JSON text, one per row or line.

Two layouts are read the same way:

* a topic table with ``topic_partition, record_offset, landed_at, value``;
* landed files, JSON lines under ``topics/<topic>/partition=<n>/``, as a
  bucket connector writes them.

Every feed field is read as text with a declared schema (no inference pass),
and rows whose value is not a JSON object are set aside, never fatal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.sources.tables import read_partitioned, write_partitioned
from feedyard.feeds import Feed
from feedyard.functions.columns import is_whole_number
from feedyard.functions.wire import is_object, parse_record, parsed_once

META = ("topic_partition", "record_offset", "landed_at")


def kafka_topic_rows(kafka: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source (batch or streaming) in the topic layout.

    ``partition``, ``offset`` and ``timestamp`` become ``topic_partition``,
    ``record_offset`` and ``landed_at``; the binary ``value`` is decoded as UTF-8.
    """
    return kafka.select(F.col("partition").cast("int").alias("topic_partition"),
                        F.col("offset").cast("bigint").alias("record_offset"),
                        F.col("timestamp").cast("timestamp").alias("landed_at"),
                        F.col("value").cast("string").alias("value"))


def select_partitions(raw: DataFrame, partitions: Sequence[int] | None,
                      column: str = "topic_partition") -> DataFrame:
    """Keeps the chosen topic partitions; the filter reaches the scan."""
    if partitions is None:
        return raw
    return raw.where(F.col(column).isin(list(partitions)))


def decode_topic(raw: DataFrame, feed: Feed, value: str = "value",
                 fields: Sequence[str] | None = None) -> DataFrame:
    """Adds ``_rec`` (the parsed record) and ``_status`` to raw topic rows.

    ``_status`` is ``ok``, ``bad_key`` (a JSON object whose key is absent, null
    or not a whole number) or ``not_object``.  With ``fields`` only those
    fields (and the key) are built; the whole text is still checked.
    """
    spec = feed.narrowed(fields + (feed.key,)) if fields else feed
    parsed = parsed_once(raw, parse_record(F.col(value), spec), "_rec")
    return parsed.withColumn("_status", record_status(F.col("_rec"), feed))


def record_status(rec: Column, feed: Feed) -> Column:
    """``not_object``, ``bad_key`` or ``ok`` for a parsed record."""
    key = rec[feed.key]
    return (F.when(~is_object(rec), F.lit("not_object"))
             .when(~is_whole_number(key), F.lit("bad_key"))
             .otherwise(F.lit("ok")))


def record_columns(feed: Feed, source: str = "_rec",
                   fields: Sequence[str] | None = None) -> list[Column]:
    """Every wire field of ``feed`` from the parsed struct; unparsed fields are NULL."""
    present = set(fields or feed.fields) | {feed.key}
    return [(F.col(f"{source}.{f}") if f in present else F.lit(None).cast("string")).alias(f)
            for f in feed.fields]


def topic_records(raw: DataFrame, feed: Feed, keep: Sequence[str] = META,
                  fields: Sequence[str] | None = None) -> DataFrame:
    """One row per topic row whose value is a JSON object, fields as text.

    Every delivery is kept, repeats included; ``keep`` columns are copied.
    With ``fields`` only those fields are parsed and the others are NULL.
    """
    fields = tuple(fields) if fields else None
    decoded = decode_topic(raw, feed, fields=fields)
    return (decoded.where(F.col("_status") != "not_object")
                   .select(*[F.col(c) for c in keep], *record_columns(feed, fields=fields)))


def read_topic(spark: SparkSession, path: str, feed: Feed,
               partitions: Sequence[int] | None = None,
               fields: Sequence[str] | None = None) -> DataFrame:
    """Reads a topic table into the feed's text fields plus partition, offset and time.

    ``fields`` limits parsing to the fields a job uses; the others come back NULL.
    """
    raw = select_partitions(spark.read.parquet(path), partitions)
    return topic_records(raw, feed, fields=fields)


def stage_topic(raw: DataFrame, feed: Feed, path: str) -> None:
    """Parses a topic once and writes it, by ``_status``, to the new folder ``path``.

    ``_status=ok`` and ``_status=bad_key`` hold records (fields as text);
    ``_status=not_object`` holds the rows that are not records, with their
    partition, offset, time and raw value.
    """
    decoded = decode_topic(raw, feed)
    aside = F.when(F.col("_status") == "not_object", F.col("value")).alias("value")
    write_partitioned(decoded.select(*[F.col(c) for c in META], aside, *record_columns(feed), "_status"),
                      path, "_status")


def staged_records(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """The records of a staged topic, fields as text, repeats kept."""
    return (read_partitioned(spark, path).where(F.col("_status") != "not_object")
                 .select(*META, *feed.fields))


def staged_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a staged topic that are not records, with partition and offset."""
    return read_partitioned(spark, path).where(F.col("_status") == "not_object").select(*META, "value")


def land_topic(records: DataFrame, root: str, topic: str, partition: Column,
               mode: str = "append") -> str:
    """Writes record texts (column ``value``) as JSON lines per topic partition.

    The layout is ``<root>/topics/<topic>/partition=<n>/part-*.txt``; each
    task writes its own files, so landing scales with the cluster.
    """
    path = f"{root.rstrip('/')}/topics/{topic}"
    (records.select(F.col("value"), partition.alias("partition"))
            .write.mode(mode).partitionBy("partition").text(path))
    return path


def landed_topic_rows(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Landed JSON lines of ``topics/<topic>/partition=<n>/`` in the topic layout.

    Landed files keep the partition but not the offset or landing time, which
    are NULL here.
    """
    raw = spark.read.text(f"{root.rstrip('/')}/topics/{topic}")
    return raw.select(F.col("partition").cast("int").alias("topic_partition"),
                      F.lit(None).cast("bigint").alias("record_offset"),
                      F.lit(None).cast("timestamp").alias("landed_at"), "value")


def read_landed_topic(spark: SparkSession, root: str, topic: str, feed: Feed,
                      partitions: Sequence[int] | None = None) -> DataFrame:
    """Reads landed JSON lines of a topic; ``partitions=[0]`` reads only partition 0.

    Partition folders are pruned by the filter, so unread partitions cost nothing.
    """
    raw = spark.read.text(f"{root.rstrip('/')}/topics/{topic}")
    raw = select_partitions(raw, partitions, column="partition")
    return topic_records(raw.withColumnRenamed("partition", "topic_partition"), feed,
                         keep=("topic_partition",))
