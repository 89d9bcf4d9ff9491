"""Joins of the feeds on the post key ``ind``.

All joins are inner equi-joins: NULL and unmatched keys drop out and a key held
m times on one side and n times on the other gives m*n rows.  The join keys are
spread evenly apart from repeats; adaptive execution splits a skewed key's
partition.  Reports never materialise the m*n rows: they join per-key counts
(:func:`pair_counts`) instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.functions.columns import age_group, utc_year

PIN_COLUMNS = ("ind", "unique_id", "title", "description", "follower_count", "poster_name",
               "tag_list", "is_image_or_video", "image_src", "save_location", "category")

#: About so many rows of :func:`posts_enriched` are made by one task, in at most so many tasks.
TASK_ROWS = 1_000_000
MOST_TASKS = 20_000


def posts_with_geo(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Clean posts with country, coordinates and time of every matching location."""
    return (pin.where(F.col("ind").isNotNull())
               .join(geo.select("ind", "country", "coordinates", "timestamp"), "ind")
               .select(*PIN_COLUMNS, "country", "coordinates", "timestamp"))


def posts_with_users(pin: DataFrame, user: DataFrame) -> DataFrame:
    """Clean posts with user name, age and join time of every matching user."""
    return (pin.where(F.col("ind").isNotNull())
               .join(user.select("ind", "user_name", "age", "date_joined"), "ind")
               .select(*PIN_COLUMNS, "user_name", "age", "date_joined"))


def posts_enriched(pin: DataFrame, geo: DataFrame, user: DataFrame, scratch: str,
                   task_rows: int = TASK_ROWS) -> DataFrame:
    """One wide row per post, location and user sharing a key, with derived groups.

    A key held m, n and p times gives m*n*p rows, so a few hundred copies outweigh all other keys
    together.  The rows of a key with over ``task_rows`` of them are made by many tasks, each of which
    joins some of its posts, locations and users.  The feeds are stored in the new folder ``scratch``,
    since they are counted before they are joined.
    """
    feeds = {
        "posts": pin.select(*PIN_COLUMNS),
        "places": geo.select("ind", "country", "coordinates", F.col("timestamp").alias("post_time"),
                             utc_year(F.col("timestamp")).alias("post_year")),
        "users": user.select("ind", "user_name", "age", "date_joined", age_group(F.col("age")).alias("age_group"),
                             utc_year(F.col("date_joined")).alias("year_joined")),
    }
    read = pin.sparkSession.read
    for name, rows in feeds.items():
        rows.where(F.col("ind").isNotNull()).write.parquet(f"{scratch}/{name}")
        feeds[name] = read.parquet(f"{scratch}/{name}")

    copies = reduce(DataFrame.unionByName, [
        rows.select("ind", *[F.lit(int(name == own)).alias(name) for name in feeds]) for own, rows in feeds.items()
    ]).groupBy("ind").agg(*[F.sum(name).alias(name) for name in feeds])
    joined = F.col("posts").cast("double") * F.col("places") * F.col("users")
    side = task_rows ** (1 / 3)  # of each feed; copies of rows are then few beside the rows they make
    (copies.where(joined > task_rows).select("ind", *[F.ceil(F.col(name) / side).cast("int").alias(name) for name in feeds])
           .write.parquet(f"{scratch}/parts"))
    parts = read.parquet(f"{scratch}/parts")
    work = copies.agg(F.sum(joined + F.col("posts") + F.col("places") + F.col("users"))).first()[0] or 0

    on = ["ind", *[f"{name}_part" for name in feeds]]
    dealt = [_dealt(rows, parts, name) for name, rows in feeds.items()]
    if work > task_rows * pin.sparkSession.sparkContext.defaultParallelism:
        # Partitions that hold few bytes but make many rows would else be merged.
        dealt = [rows.repartition(min(MOST_TASKS, ceil(work / task_rows)), *on) for rows in dealt]
    posts, places, users = [rows.hint("merge") for rows in dealt]
    return (posts.join(places, on).join(users, on)
                 .select(*PIN_COLUMNS, "country", "coordinates", "post_time",
                         "user_name", "age", "date_joined", "age_group", "post_year", "year_joined"))


def _dealt(rows: DataFrame, parts: DataFrame, own: str) -> DataFrame:
    """Gives each row one part of its own feed and a copy for every part of the other feeds.

    Rows are numbered as they lie in their files, so a task that runs again deals them alike.
    """
    names = [c for c in parts.columns if c != "ind"]
    dealt = (rows.withColumn("_number", F.monotonically_increasing_id()).join(parts, "ind", "left")
                 .na.fill(1, names)
                 .withColumn(f"{own}_part", (F.col("_number") % F.col(own)).cast("int")))
    for name in names:
        if name != own:
            dealt = dealt.withColumn(f"{name}_part", F.explode(F.sequence(F.lit(0), F.col(name) - 1)))
    return dealt.drop("_number", *names)


def key_counts(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Rows per key and value combination, for non-NULL keys.

    Partial aggregation runs before the shuffle, so a key repeated many times
    leaves each map task as one row per distinct value combination.
    """
    return (df.where(F.col("ind").isNotNull())
              .groupBy("ind", *columns).agg(F.count(F.lit(1)).alias(name)))


def pair_counts(left: DataFrame, left_columns: Sequence[str],
                right: DataFrame, right_columns: Sequence[str]) -> DataFrame:
    """How many joined row pairs each value combination stands for.

    Equivalent to joining ``left`` and ``right`` on ``ind`` and counting rows per
    ``left_columns + right_columns``, but only per-key counts are shuffled
    and joined: a key with m and n copies contributes one row with ``pairs = m*n``.
    """
    lc = key_counts(left, left_columns, "_left_rows")
    rc = key_counts(right, right_columns, "_right_rows")
    return (lc.join(rc, "ind")
              .select("ind", *left_columns, *right_columns,
                      (F.col("_left_rows") * F.col("_right_rows")).alias("pairs")))
