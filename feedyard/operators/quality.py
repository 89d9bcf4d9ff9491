"""Data-quality checks on landed feeds: rejects, parse audits, gaps and repeats.

Every check is a distributed aggregation; key sets of several feeds are
combined with one union and one grouping instead of chains of joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedyard.feeds import FEEDS, Feed
from feedyard.functions.columns import (
    blank_to_null, parse_count, parse_timestamp, placeholder_to_null, to_long,
)
from feedyard.functions.wire import parse_stream_envelope, parsed_once
from feedyard.sources.streams import envelope_reason, stream_feed
from feedyard.sources.topics import decode_topic

_TOPIC_REASONS = {
    "not_object": "value is not a JSON object",
    "bad_key": "key is absent, null or not a whole number",
}


def topic_rejects(raw: DataFrame, feed: Feed) -> DataFrame:
    """Topic rows that are not a JSON object or carry no usable key, with a reason."""
    decoded = decode_topic(raw, feed)
    reason = F.when(F.col("_status") == "not_object", F.lit(_TOPIC_REASONS["not_object"])) \
              .otherwise(F.lit(_TOPIC_REASONS["bad_key"]))
    return (decoded.where(F.col("_status") != "ok")
                   .select(F.lit(feed.name).alias("feed"), "topic_partition", "record_offset",
                           "landed_at", "value", reason.alias("reason")))


def check_envelopes(raw: DataFrame) -> DataFrame:
    """Adds to stream rows their ``feed``, the ``reason`` why they hold no usable record, and the record's ``key``.

    One pass: each row is parsed once, with the schema of the feed its stream
    names, and rows of unknown streams are reported as such.
    """
    feed = stream_feed(F.col("stream_name"))
    parsed = {name: F.when(feed == F.lit(name), parse_stream_envelope(F.col("data"), spec))
              for name, spec in FEEDS.items()}
    decoded = parsed_once(raw.withColumn("feed", feed), F.struct(*[
        c.alias(name) for name, c in parsed.items()]), "_envs")
    reasons = [F.when(F.col("feed") == F.lit(name),
                      envelope_reason(F.col(f"_envs.{name}"), spec))
               for name, spec in FEEDS.items()]
    reason = F.when(F.col("feed").isNull(), F.lit("unknown stream")).otherwise(F.coalesce(*reasons))
    keys = [F.col(f"_envs.{name}.Data.{spec.key}") for name, spec in FEEDS.items()]
    return decoded.select(*raw.columns, "feed", reason.alias("reason"), to_long(F.coalesce(*keys)).alias("key"))


def envelope_rejects(raw: DataFrame) -> DataFrame:
    """Stream rows whose envelope does not decode into a record of their stream's feed."""
    return (check_envelopes(raw).where(F.col("reason").isNotNull())
            .select("feed", "stream_name", "sequence_number", "arrival_time", "data", "reason"))


def follower_count_audit(records: DataFrame) -> DataFrame:
    """Per distinct raw follower-count text: the parsed value and how many records carry it.

    Texts are counted first, so the parser runs once per distinct text.
    """
    counted = records.groupBy(F.col("follower_count").alias("raw_follower_count")) \
                     .agg(F.count(F.lit(1)).alias("records"))
    cleaned = placeholder_to_null(blank_to_null(F.col("raw_follower_count")),
                                  FEEDS["pin"].placeholders["follower_count"])
    return counted.select("raw_follower_count",
                          parse_count(cleaned).alias("parsed_follower_count"), "records")


def timestamp_audit(records: DataFrame, feed: str, field: str) -> DataFrame:
    """One row: records, missing, parsed and unparsed counts of one time field."""
    text = F.col(field)
    missing = text.isNull() | (text == "")
    parsed = parse_timestamp(blank_to_null(text)).isNotNull()
    return records.agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(missing, 1)).alias("missing"),
        F.count(F.when(parsed, 1)).alias("parsed"),
    ).select(F.lit(feed).alias("feed"), F.lit(field).alias("field"), "records", "missing",
             "parsed", (F.col("records") - F.col("missing") - F.col("parsed")).alias("unparsed"))


def _flags(df: DataFrame, which: int) -> DataFrame:
    cols = [F.lit(1 if i == which else 0).alias(n) for i, n in enumerate(("_p", "_g", "_u"))]
    return df.select("ind", *cols)


def join_gaps(pin: DataFrame, geo: DataFrame, user: DataFrame) -> DataFrame:
    """Post keys missing from the location feed or the user feed."""
    keys = (_flags(pin, 0).unionByName(_flags(geo, 1)).unionByName(_flags(user, 2))
            .where(F.col("ind").isNotNull())
            .groupBy("ind").agg(F.max("_p").alias("_p"), F.max("_g").alias("_g"),
                                F.max("_u").alias("_u")))
    return (keys.where((F.col("_p") == 1) & ((F.col("_g") == 0) | (F.col("_u") == 0)))
                .select("ind", (F.col("_g") == 1).alias("has_geo"),
                        (F.col("_u") == 1).alias("has_user")))


def join_fanout(pin: DataFrame, geo: DataFrame, user: DataFrame) -> DataFrame:
    """Rows per key in each feed and the rows the key adds to each join, where above 1."""
    rows = (_flags(pin, 0).unionByName(_flags(geo, 1)).unionByName(_flags(user, 2))
            .where(F.col("ind").isNotNull())
            .groupBy("ind").agg(F.sum("_p").cast("bigint").alias("pin_rows"),
                                F.sum("_g").cast("bigint").alias("geo_rows"),
                                F.sum("_u").cast("bigint").alias("user_rows")))
    out = rows.where(F.col("pin_rows") > 0).select(
        "ind", "pin_rows", "geo_rows", "user_rows",
        (F.col("pin_rows") * F.col("geo_rows")).alias("geo_join_rows"),
        (F.col("pin_rows") * F.col("user_rows")).alias("user_join_rows"))
    return out.where((F.col("geo_join_rows") > 1) | (F.col("user_join_rows") > 1))


def repeated_keys(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Keys delivered more than once per feed: distinct sends and total deliveries.

    ``cleaned`` maps a feed name to its clean rows with ``topic_partition`` and
    ``record_offset``.  Copies of one send are folded map-side first.
    """
    per_send = reduce(DataFrame.unionByName, [
        df.where(F.col("ind").isNotNull())
          .select(F.lit(name).alias("feed"), "ind", "topic_partition", "record_offset")
        for name, df in cleaned.items()])
    sends = per_send.groupBy("feed", "ind", "topic_partition", "record_offset") \
                    .agg(F.count(F.lit(1)).alias("_copies"))
    return (sends.groupBy("feed", "ind")
                 .agg(F.count(F.lit(1)).alias("sends"), F.sum("_copies").alias("deliveries"))
                 .where(F.col("deliveries") > 1))


def source_coverage(sources: dict[str, DataFrame], cleaned: dict[str, DataFrame]) -> DataFrame:
    """Per feed: source rows, landed records and keys, keys never landed and unknown keys."""
    parts = []
    for name, src in sources.items():
        key = FEEDS[name].key
        parts.append(src.select(F.lit(name).alias("feed"), F.col(key).cast("bigint").alias("ind"),
                                F.lit(1).alias("_s"), F.lit(0).alias("_c")))
        parts.append(cleaned[name].select(F.lit(name).alias("feed"), "ind",
                                          F.lit(0).alias("_s"), F.lit(1).alias("_c")))
    per_key = (reduce(DataFrame.unionByName, parts)
               .groupBy("feed", "ind").agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c")))
    known = F.col("ind").isNotNull()
    out = per_key.groupBy("feed").agg(
        F.sum("_s").cast("bigint").alias("source_rows"),
        F.sum("_c").cast("bigint").alias("landed_records"),
        F.count(F.when(known & (F.col("_s") > 0) & (F.col("_c") > 0), 1)).alias("landed_keys"),
        F.count(F.when(known & (F.col("_s") == 0) & (F.col("_c") > 0), 1)).alias("unknown_keys"),
        F.coalesce(F.sum(F.when(~known, F.col("_c"))), F.lit(0)).cast("bigint").alias("null_keys"))
    return out.select("feed", "source_rows", "landed_records", "landed_keys",
                      (F.col("source_rows") - F.col("landed_keys")).alias("never_landed"),
                      "unknown_keys", "null_keys")


def delivery_lateness(topics: dict[str, DataFrame], block: int = 65536) -> DataFrame:
    """Per feed and topic partition: deliveries that landed before earlier offsets did.

    A delivery is out of order when a record at a lower offset of the same
    partition landed later; its lag is the gap to the latest such landing.
    Copies of one delivery count once.  The running maximum over offsets is
    computed in two levels (per block of ``block`` offsets, then within a
    block), so no task holds a whole partition.
    """
    rows = reduce(DataFrame.unionByName, [
        dedupe_delivery_times(df).select(F.lit(name).alias("feed"), "topic_partition",
                                         "record_offset", "landed_at")
        for name, df in topics.items()])
    rows = rows.withColumn("_block", F.floor(F.col("record_offset") / F.lit(block)))
    part = ["feed", "topic_partition"]
    blocks = rows.groupBy(*part, "_block").agg(F.max("landed_at").alias("_block_max"))
    earlier_blocks = Window.partitionBy(*part).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.max("_block_max").over(earlier_blocks)).drop("_block_max")
    earlier_rows = Window.partitionBy(*part, "_block").orderBy("record_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = F.greatest(F.col("_before"), F.max("landed_at").over(earlier_rows))
    lag = (F.unix_micros(F.col("_prior")) - F.unix_micros(F.col("landed_at"))) / F.lit(1e6)
    scored = (rows.join(blocks, [*part, "_block"])
                  .withColumn("_prior", prior)
                  .withColumn("_lag", F.when(F.col("landed_at") < F.col("_prior"), lag)))
    return scored.groupBy(*part).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("_lag").alias("out_of_order"),
        F.count(F.when(F.col("_lag") > 60, 1)).alias("late_over_minute"),
        F.count(F.when(F.col("_lag") > 3600, 1)).alias("late_over_hour"),
        F.max("_lag").alias("max_lag_seconds"))


def dedupe_delivery_times(raw: DataFrame) -> DataFrame:
    """One row per topic partition and offset with its landing time."""
    return raw.groupBy("topic_partition", "record_offset").agg(F.max("landed_at").alias("landed_at"))


def transport_reconciliation(topic: dict[str, DataFrame], stream: dict[str, DataFrame]) -> DataFrame:
    """Per feed: distinct keys delivered by the topic, by the stream, by both and by one only.

    ``topic`` and ``stream`` map a feed name to its clean rows from each
    transport.  One union and two aggregations; copies fold map-side.
    """
    parts = []
    for name in topic:
        parts.append(topic[name].select(F.lit(name).alias("feed"), "ind",
                                        F.lit(1).alias("_t"), F.lit(0).alias("_s")))
        parts.append(stream[name].select(F.lit(name).alias("feed"), "ind",
                                         F.lit(0).alias("_t"), F.lit(1).alias("_s")))
    keys = (reduce(DataFrame.unionByName, parts).where(F.col("ind").isNotNull())
            .groupBy("feed", "ind").agg(F.max("_t").alias("_t"), F.max("_s").alias("_s")))
    both = (F.col("_t") == 1) & (F.col("_s") == 1)
    return keys.groupBy("feed").agg(
        F.count(F.when(F.col("_t") == 1, 1)).alias("topic_keys"),
        F.count(F.when(F.col("_s") == 1, 1)).alias("stream_keys"),
        F.count(F.when(both, 1)).alias("in_both"),
        F.count(F.when((F.col("_t") == 1) & (F.col("_s") == 0), 1)).alias("topic_only"),
        F.count(F.when((F.col("_t") == 0) & (F.col("_s") == 1), 1)).alias("stream_only"))
