"""Declarative description of the three feeds.

One ``Feed`` per feed drives the readers (all-text schema), the encoders (field
order on the wire), the cleaners (placeholders) and the data-quality checks
(key field).  Field names and order are fixed by the producer of the records.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T


@dataclass(frozen=True)
class Feed:
    name: str
    fields: tuple[str, ...]
    key: str
    placeholders: dict[str, str] = field(default_factory=dict)
    clean_columns: tuple[str, ...] = ()
    derived: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def text_schema(self) -> T.StructType:
        """Every wire field as nullable text: numbers keep their written form."""
        return T.StructType([T.StructField(f, T.StringType(), True) for f in self.fields])

    def fields_for(self, columns) -> tuple[str, ...]:
        """The wire fields that clean ``columns`` are made from, plus the key, in wire order."""
        need = {self.key}
        for c in columns:
            need.update(self.derived.get(c, (c,)))
        return tuple(f for f in self.fields if f in need)

    def narrowed(self, fields) -> "Feed":
        """This feed reading only ``fields``; parsing skips the others."""
        return replace(self, fields=tuple(f for f in self.fields if f in set(fields)))


# Texts the producer writes in place of a missing value, per post column.
PIN_PLACEHOLDERS = {
    "title": "No Title Data Available",
    "description": "No description available Story format",
    "follower_count": "User Info Error",
    "image_src": "Image src error.",
    "tag_list": "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",
}

PIN = Feed(
    name="pin",
    fields=(
        "index", "unique_id", "title", "description", "poster_name", "follower_count",
        "tag_list", "is_image_or_video", "image_src", "downloaded", "save_location", "category",
    ),
    key="index",
    placeholders=PIN_PLACEHOLDERS,
    derived={"ind": ("index",)},
    clean_columns=(
        "ind", "unique_id", "title", "description", "follower_count", "poster_name",
        "tag_list", "is_image_or_video", "image_src", "save_location", "category",
    ),
)

GEO = Feed(
    name="geo",
    fields=("ind", "timestamp", "latitude", "longitude", "country"),
    key="ind",
    clean_columns=("ind", "country", "coordinates", "timestamp"),
    derived={"coordinates": ("latitude", "longitude")},
)

USER = Feed(
    name="user",
    fields=("ind", "first_name", "last_name", "age", "date_joined"),
    key="ind",
    clean_columns=("ind", "user_name", "age", "date_joined"),
    derived={"user_name": ("first_name", "last_name")},
)

FEEDS: dict[str, Feed] = {f.name: f for f in (PIN, GEO, USER)}

# Wire format of every date and time field: month first, no zone.
WIRE_TIME_FORMAT = "MM/dd/yyyy, HH:mm:ss"

# Prefix the producer puts before every save path.
SAVE_PREFIX = "Local save in "

# Table names of the sources, landed topics and streams, per feed.
SOURCE_TABLES = {"pin": "pin_source", "geo": "geo_source", "user": "user_source"}
TOPIC_TABLES = {"pin": "pin_topic", "geo": "geo_topic", "user": "user_topic"}
STREAM_TABLES = {"pin": "pin_stream", "geo": "geo_stream", "user": "user_stream"}

# Stream name suffix -> feed; the stream a record arrived on decides its feed.
STREAM_FEEDS = {"feed-pin": "pin", "feed-geo": "geo", "feed-user": "user"}

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType(), True),
    T.StructField("record_offset", T.LongType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
    T.StructField("value", T.StringType(), True),
])

STREAM_SCHEMA = T.StructType([
    T.StructField("sequence_number", T.StringType(), True),
    T.StructField("stream_name", T.StringType(), True),
    T.StructField("shard_id", T.StringType(), True),
    T.StructField("partition_key", T.StringType(), True),
    T.StructField("arrival_time", T.TimestampType(), True),
    T.StructField("data", T.StringType(), True),
])
