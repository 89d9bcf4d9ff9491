"""JSON wire formats: records, the batch envelope and the stream envelope.

Encoding turns typed rows into JSON text with ``to_json``; decoding parses it
with ``from_json`` against a declared all-text schema, so numbers keep their
written form and no inference pass over the data is needed.  A hidden corrupt
record column tells apart text that is not exactly one JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedyard.feeds import Feed
from feedyard.functions.columns import wire_time

CORRUPT = "_corrupt_record"

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
_KEEP_NULLS = {"ignoreNullFields": "false"}


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])


#: A JSON number outside strings, after all that stands between it and the number before it.
_NUMBER = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
           r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9A-Za-z.+-]|\s*:)")


def _parse_one(text: Column, schema: T.StructType) -> Column:
    """Parses ``text`` as exactly one JSON object; NULL if it is empty or ``null``.

    Numbers are quoted first, since the parser would write them anew (``12.30`` as ``12.3``).  The text
    then becomes one member of an object with a second one behind it, which is only reached if the
    text is one whole value.
    """
    around = _with_corrupt(T.StructType([T.StructField("one", schema), T.StructField("end", T.StringType())]))
    quoted = F.regexp_replace(text, _NUMBER, '$1"$2"')
    parsed = F.from_json(F.concat(F.lit('{"one":'), quoted, F.lit(',"end":"1"}')), around, _PARSE_OPTIONS)

    def checked(p: Column) -> Column:
        broken = p[CORRUPT].isNotNull() | p["end"].isNull()
        return F.when(broken | p["one"].isNotNull(), F.struct(
            *[p["one"][name].alias(name) for name in schema.names], F.when(broken, text).alias(CORRUPT)))

    return F.when(F.trim(text) != "", F.transform(F.array(parsed), checked)[0])


def parse_record(value: Column, feed: Feed) -> Column:
    """Parses one record's JSON text into a struct of the feed's fields as text.

    Numbers keep the text they were written in.  The struct carries ``_corrupt_record``; see
    :func:`is_object`.
    """
    return _parse_one(value, feed.text_schema())


def parsed_once(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Adds ``parsed`` as column ``name``, evaluated exactly once per row.

    A filter on a parsed column would otherwise be pushed below the parse and
    repeat it; producing the column from a one-element generator keeps the
    filter above it, so each record is parsed once.
    """
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(name)))))


def is_object(parsed: Column) -> Column:
    """True when the parsed text was one JSON object (not empty, null, truncated, two of them, ...)."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def envelope_schema(feed: Feed) -> T.StructType:
    return T.StructType([
        T.StructField("StreamName", T.StringType(), True),
        T.StructField("Data", feed.text_schema(), True),
        T.StructField("PartitionKey", T.StringType(), True),
    ])


def parse_stream_envelope(data: Column, feed: Feed) -> Column:
    """Parses a stream envelope ``{StreamName, Data, PartitionKey}``.

    ``Data`` comes back as the struct of the feed's fields as text; a ``Data``
    member that is not an object marks the envelope corrupt.
    """
    return _parse_one(data, envelope_schema(feed))


def record_struct(df: DataFrame, feed: Feed) -> Column:
    """The feed's fields of a typed row as a struct ready for the wire.

    Dates and timestamps become wire text; numbers and text stay typed so that
    JSON encoding writes numbers as numbers.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in feed.fields:
        dt = types[name]
        c = F.col(name)
        if isinstance(dt, (T.TimestampNTZType, T.DateType)):
            c = wire_time(c, is_local=True)
        elif isinstance(dt, T.TimestampType):
            c = wire_time(c, is_local=False)
        cols.append(c.alias(name))
    return F.struct(*cols)


def encode_record(df: DataFrame, feed: Feed) -> Column:
    """The record as JSON text with every key present (NULL as ``null``)."""
    return F.to_json(record_struct(df, feed), _KEEP_NULLS)


def batch_envelope(df: DataFrame, feed: Feed) -> Column:
    """``{"records":[{"value": record}]}`` for the batch transport."""
    return F.to_json(
        F.struct(F.array(F.struct(record_struct(df, feed).alias("value"))).alias("records")),
        _KEEP_NULLS)


def stream_envelope(df: DataFrame, feed: Feed, stream_name: Column, partition_key: Column) -> Column:
    """``{"StreamName":..., "Data": record, "PartitionKey":...}`` for the stream transport."""
    return F.to_json(
        F.struct(stream_name.alias("StreamName"), record_struct(df, feed).alias("Data"),
                 partition_key.alias("PartitionKey")),
        _KEEP_NULLS)


def batch_envelope_records(envelope: Column) -> Column:
    """The record texts inside batch envelopes, as an array of JSON strings."""
    schema = T.StructType([T.StructField("records", T.ArrayType(T.StructType([
        T.StructField("value", T.StringType(), True)])), True)])
    return F.from_json(envelope, schema)["records"]["value"]


def format_temporals(df: DataFrame) -> DataFrame:
    """Every date and timestamp column of ``df`` rendered as wire text, other columns as they are."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.DateType)):
            c = wire_time(c, is_local=True)
        elif isinstance(f.dataType, T.TimestampType):
            c = wire_time(c, is_local=False)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def decode_envelope(df: DataFrame, feed: Feed, kind: str, column: str = "value") -> DataFrame:
    """Records inside envelopes, as the feed's fields in text.

    ``kind="batch"`` unwraps ``{"records":[{"value": record}, ...]}`` (one row per
    record); ``kind="stream"`` unwraps ``{"StreamName", "Data", "PartitionKey"}``.
    Envelopes that hold no JSON-object record give no row.
    """
    if kind == "batch":
        texts = df.select(F.explode(batch_envelope_records(F.col(column))).alias("_text"))
        parsed = parsed_once(texts, parse_record(F.col("_text"), feed), "_rec")
        return (parsed.where(is_object(F.col("_rec")))
                      .select(*[F.col(f"_rec.{f}").alias(f) for f in feed.fields]))
    if kind == "stream":
        parsed = parsed_once(df, parse_stream_envelope(F.col(column), feed), "_env")
        ok = F.col("_env.Data").isNotNull() & F.col(f"_env.{CORRUPT}").isNull()
        return parsed.where(ok).select(*[F.col(f"_env.Data.{f}").alias(f) for f in feed.fields])
    raise ValueError(f"unknown envelope kind: {kind}")
