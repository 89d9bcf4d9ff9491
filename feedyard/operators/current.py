"""The current state of posts: for each feed and post, what was delivered last by topic or stream."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.feeds import FEEDS
from feedyard.operators.cleaning import clean_feed
from feedyard.operators.joins import PIN_COLUMNS
from feedyard.sources.streams import stream_feed, stream_records

#: Which of two deliveries of a key is the later one; at the same time, a topic's counts as later.
DELIVERY_ORDER = ("delivered_at", "from_topic", "topic_partition", "record_offset", "shard_id", "sequence_number")


def all_deliveries(topic: DataFrame, stream: DataFrame, feed: str) -> DataFrame:
    """The clean rows of a feed's topic records and stream rows, with the columns of ``DELIVERY_ORDER``."""
    spec = FEEDS[feed]
    landed = clean_feed(topic, spec, keep=("topic_partition", "record_offset", "landed_at"))
    own = stream.where(stream_feed(F.col("stream_name")) == feed)
    arrived = clean_feed(stream_records(own, spec, keep=("shard_id", "sequence_number", "arrival_time")), spec,
                         keep=("shard_id", "sequence_number", "arrival_time"))
    return (landed.withColumnRenamed("landed_at", "delivered_at").withColumn("from_topic", F.lit(True))
            .unionByName(arrived.withColumnRenamed("arrival_time", "delivered_at").withColumn("from_topic", F.lit(False)),
                         allowMissingColumns=True))


def join_current(latest: Mapping[str, DataFrame]) -> DataFrame:
    """Posts with their location and user, from one row per key and feed; what a feed lacks is NULL."""
    geo = latest["geo"].select("ind", "country", "coordinates", F.col("timestamp").alias("post_time"))
    user = latest["user"].select("ind", "user_name", "age", "date_joined")
    return (latest["pin"].select(*PIN_COLUMNS, "delivered_at").join(geo, "ind", "left").join(user, "ind", "left")
            .select(*PIN_COLUMNS, "country", "coordinates", "post_time", "user_name", "age", "date_joined", "delivered_at"))
