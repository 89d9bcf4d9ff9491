"""Ingestion: source tables -> encoded records -> topics and streams.

The producer's work (pick a feed's fields, render times as wire text, wrap
the record in the transport's envelope, send it) runs as one distributed job
per feed instead of one request per row.  Sources are read with parallel
scans (a Parquet table here, :func:`~feedyard.sources.jdbc.read_source_table`
against a database).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.feeds import FEEDS
from feedyard.functions.wire import (
    batch_envelope, batch_envelope_records, encode_record, stream_envelope,
)
from feedyard.operators.cleaning import clean_feed
from feedyard.sources.publish import publish_records
from feedyard.sources.topics import land_topic, topic_records


def _key(feed: str) -> Column:
    return F.col(FEEDS[feed].key).cast("bigint")


def encoded_records(sources: dict[str, DataFrame]) -> DataFrame:
    """``(feed, ind, value)``: every source row as its JSON record."""
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(feed).alias("feed"), _key(feed).alias("ind"),
                  encode_record(df, FEEDS[feed]).alias("value"))
        for feed, df in sources.items()])


def batch_envelopes(sources: dict[str, DataFrame]) -> DataFrame:
    """``(feed, ind, envelope)``: every source row wrapped for the batch transport."""
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(feed).alias("feed"), _key(feed).alias("ind"),
                  batch_envelope(df, FEEDS[feed]).alias("envelope"))
        for feed, df in sources.items()])


def topic_name(prefix: str, feed: str) -> str:
    return f"{prefix}.{feed}" if prefix else feed


def ingest_to_topics(sources: dict[str, DataFrame], root: str, prefix: str = "feed",
                     partitions: int = 6) -> dict[str, str]:
    """Publishes every source row and lands it under ``topics/<prefix>.<feed>/``.

    Records travel in the batch envelope; the landing step unwraps them and
    writes one JSON line per record into ``partition=<ind mod partitions>``.
    Returns the landed folder of each feed.
    """
    landed = {}
    for feed, df in sources.items():
        sent = df.select(_key(feed).alias("ind"), batch_envelope(df, FEEDS[feed]).alias("envelope"))
        received = sent.select("ind", F.explode(batch_envelope_records(F.col("envelope")))
                               .alias("value"))
        landed[feed] = land_topic(received, root, topic_name(prefix, feed),
                                  F.pmod(F.col("ind"), F.lit(partitions)), mode="errorifexists")
    return landed


def _clean_digests(raw: DataFrame, feed: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The key and a digest of the whole clean row of each record in ``raw``; NULLs are equal to each other."""
    clean = clean_feed(topic_records(raw, FEEDS[feed], keep=keep), feed, keep=keep)
    row = F.to_json(F.struct(*FEEDS[feed].clean_columns), {"ignoreNullFields": "false"})
    return clean.select(*keep, "ind", F.sha2(row, 256).alias("digest"))


def missing_records(sources: dict[str, DataFrame], topics: dict[str, DataFrame], partitions: int = 6) -> DataFrame:
    """``(feed, ind, reason, topic_partition, value)``: source rows whose record never arrived intact.

    A record has arrived if some topic row of its feed gives the same clean row, whatever else was
    delivered for the key.  Otherwise ``reason`` is ``missing`` if no clean row has its key, else
    ``damaged``.  ``topics`` holds topic rows with a ``value``, ``value`` is the record to send again.

    Repeated deliveries are reduced to one digest before they are joined, so a key that was sent very
    often weighs no more than others.
    """
    parts = []
    for feed, df in sources.items():
        sent = df.select(F.explode(batch_envelope_records(batch_envelope(df, FEEDS[feed]))).alias("value"))
        own = _clean_digests(sent, feed, keep=("value",))
        arrived = _clean_digests(topics[feed], feed).where("ind IS NOT NULL").distinct()
        known = arrived.select("ind").distinct().withColumn("known", F.lit(True))
        lost = own.join(arrived, ["ind", "digest"], "left_anti").join(known, "ind", "left")
        parts.append(lost.select(
            F.lit(feed).alias("feed"), "ind", F.when(F.col("known"), "damaged").otherwise("missing").alias("reason"),
            F.pmod("ind", F.lit(partitions)).cast("int").alias("topic_partition"), "value"))
    return reduce(DataFrame.unionByName, parts)


def read_landed_records(spark: SparkSession, landed: dict[str, str]) -> DataFrame:
    """``(feed, topic_partition, ind, value)`` of landed topic folders."""
    parts = []
    for feed, path in landed.items():
        key = FEEDS[feed].key
        raw = spark.read.text(path)
        parts.append(raw.select(
            F.lit(feed).alias("feed"), F.col("partition").cast("int").alias("topic_partition"),
            F.get_json_object("value", f"$.{key}").try_cast("bigint").alias("ind"), "value"))
    return reduce(DataFrame.unionByName, parts)


def stream_envelopes(sources: dict[str, DataFrame], prefix: str = "feed",
                     key_column: str | None = None) -> DataFrame:
    """``(feed, ind, stream_name, partition_key, data)`` for one stream per feed.

    The partition key is ``<feed>-data`` unless ``key_column`` names a column
    whose value spreads records over shards.
    """
    parts = []
    for feed, df in sources.items():
        name = F.lit(f"{prefix}-{feed}")
        pkey = (F.col(key_column).cast("string") if key_column else F.lit(f"{feed}-data"))
        parts.append(df.select(
            F.lit(feed).alias("feed"), _key(feed).alias("ind"), name.alias("stream_name"),
            pkey.alias("partition_key"),
            stream_envelope(df, FEEDS[feed], name, pkey).alias("data")))
    return reduce(DataFrame.unionByName, parts)


def ingest_to_streams(sources: dict[str, DataFrame], target: str, prefix: str = "feed",
                      key_column: str | None = None, fmt: str = "json",
                      options: dict[str, str] | None = None) -> None:
    """Sends every source row as a stream envelope to the stream of its feed."""
    env = stream_envelopes(sources, prefix, key_column)
    publish_records(env.select(F.col("stream_name").alias("destination"),
                               F.col("partition_key").alias("key"),
                               F.col("data").alias("value")),
                    target, fmt, options)


def publish_feed_records(sources: dict[str, DataFrame], target: str, prefix: str = "feed",
                         fmt: str = "kafka", options: dict[str, str] | None = None) -> None:
    """Sends every source row's record to topic ``<prefix>.<feed>``, keyed by ``ind``."""
    rec = encoded_records(sources)
    publish_records(rec.select(F.concat(F.lit(f"{prefix}."), F.col("feed")).alias("destination"),
                               F.col("ind").cast("string").alias("key"), "value"),
                    target, fmt, options)


def published_counts(sources: dict[str, DataFrame], prefix: str = "feed") -> DataFrame:
    """``(destination, records)``: how many records :func:`publish_feed_records` sends to each topic."""
    return reduce(DataFrame.unionByName, [
        df.groupBy(F.lit(topic_name(prefix, feed)).alias("destination")).agg(F.count("*").alias("records"))
        for feed, df in sources.items()])
