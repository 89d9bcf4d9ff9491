"""Stream records: JSON envelopes ``{"StreamName", "Data", "PartitionKey"}``.

The feed of a record is the one of the stream it arrived on (``stream_name``),
never the envelope's ``StreamName``.  Decoding keeps the record's fields as text,
exactly as topic records are read, so the same cleaners apply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.feeds import STREAM_SCHEMA, Feed
from feedyard.functions.columns import is_whole_number
from feedyard.functions.wire import CORRUPT, parse_stream_envelope, parsed_once

# Stream layout columns and their types, in order.
STREAM_SCHEMA_TYPES = (("sequence_number", "string"), ("stream_name", "string"),
                       ("shard_id", "string"), ("partition_key", "string"),
                       ("arrival_time", "timestamp"), ("data", "string"))

STREAM_META = ("sequence_number", "stream_name", "shard_id", "partition_key", "arrival_time")


def stream_feed(stream_name: Column) -> Column:
    """Feed name from a stream name such as ``feed-pin``; NULL for other streams."""
    return F.nullif(F.regexp_extract(stream_name, r"-(pin|geo|user)$", 1), F.lit(""))


def envelope_reason(env: Column, feed: Feed) -> Column:
    """Why a parsed envelope does not give a usable record of ``feed``; NULL if it does."""
    rec = env["Data"]
    key = rec[feed.key]
    return (F.when(env.isNull(), F.lit("empty envelope"))
             .when(env[CORRUPT].isNotNull(),
                   F.lit("envelope or its Data is not a JSON object"))
             .when(rec.isNull(), F.lit("no Data record"))
             .when(key.isNull(), F.lit("missing key"))
             .when(~is_whole_number(key), F.lit("key is not a whole number")))


def decode_envelopes(raw: DataFrame, feed: Feed) -> DataFrame:
    """Adds ``_env`` (parsed envelope), ``_rec`` (its Data) and ``_reason``.

    ``_reason`` is NULL for a usable record and otherwise says why the record
    cannot be decoded.
    """
    env = parse_stream_envelope(F.col("data"), feed)
    return (parsed_once(raw, env, "_env")
            .withColumn("_rec", F.col("_env.Data"))
            .withColumn("_reason", envelope_reason(F.col("_env"), feed)))


def stream_records(raw: DataFrame, feed: Feed, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded records of ``feed`` whose Data member is a JSON object.

    Records with a bad key stay (the cleaner gives them a NULL key); envelopes
    that do not decode are skipped.
    """
    decoded = decode_envelopes(raw, feed)
    ok = F.col("_rec").isNotNull() & F.col(f"_env.{CORRUPT}").isNull()
    return decoded.where(ok).select(*keep, *[F.col(f"_rec.{f}").alias(f) for f in feed.fields])


def stream_rows(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Maps a stream connector's columns onto the stream layout.

    ``columns`` maps each of ``sequence_number, stream_name, shard_id,
    partition_key, arrival_time, data`` to the connector's column name;
    binary payloads are decoded as UTF-8.  Unmapped layout columns are NULL.
    """
    types = dict(STREAM_SCHEMA_TYPES)
    out = []
    for name, dtype in types.items():
        source = columns.get(name)
        c = F.col(source).cast(dtype) if source else F.lit(None).cast(dtype)
        out.append(c.alias(name))
    return df.select(*out)


def read_stream_table(spark: SparkSession, path: str) -> DataFrame:
    """Reads a table of stream records as a batch DataFrame."""
    return spark.read.schema(STREAM_SCHEMA).parquet(path)


def read_stream_rows(spark: SparkSession, path: str | None, fmt: str = "parquet",
                     options: dict[str, str] | None = None,
                     columns: dict[str, str] | None = None) -> DataFrame:
    """Reads stream records, still in their envelopes, as a streaming DataFrame.

    ``fmt`` names any streaming source: files in the stream layout, or a
    stream service connector whose column names ``columns`` maps onto the
    layout (see :func:`stream_rows`).
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt in ("parquet", "json", "orc", "csv"):
        reader = reader.schema(STREAM_SCHEMA)
    raw = reader.load(path) if path else reader.load()
    return stream_rows(raw, columns) if columns else raw


def read_feed_stream(spark: SparkSession, path: str | None, feed: Feed, fmt: str = "parquet",
                     options: dict[str, str] | None = None,
                     columns: dict[str, str] | None = None) -> DataFrame:
    """Reads one feed's stream records as a streaming DataFrame of text fields (see :func:`read_stream_rows`)."""
    raw = read_stream_rows(spark, path, fmt, options, columns)
    mine = raw.where(stream_feed(F.col("stream_name")) == F.lit(feed.name))
    return stream_records(mine, feed)


