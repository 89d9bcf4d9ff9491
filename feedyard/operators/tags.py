"""Which tags go together, by the posts that carry both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def split_tags(tag_list: Column) -> Column:
    """The distinct tags of a comma-separated list, sorted; parts that are empty or only spaces are none."""
    parts = F.transform(F.split(tag_list, ","), lambda part: F.trim(part))
    return F.array_sort(F.array_distinct(F.filter(parts, lambda tag: tag != "")))


def related_tags(posts: DataFrame, k: int = 10) -> DataFrame:
    """For each tag, the ``k`` tags whose posts overlap most with its own, all ties kept.

    ``posts`` has one row per post with a ``tag_list``.  The similarity of two tags is the share of posts
    with both among those with either.  A NULL list has no tags.

    A post is only paired with itself: each two of its tags are counted where the post lies, and partly
    summed before the shuffle.  Counts are then dealt by pair, so a tag on a third of all posts is spread
    like any other.  The top ``k`` are narrowed down in each task before a tag's rows meet.
    """
    tagged = posts.select(split_tags(F.col("tag_list")).alias("tags")).where(F.size("tags") > 0)
    counts = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("posts"))
    pairs = (tagged.select("tags", F.posexplode("tags").alias("at", "first"))
             .select("first", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("second"))
             .groupBy("first", "second").agg(F.count("*").alias("posts_together"))
             .join(counts.select(F.col("tag").alias("first"), F.col("posts").alias("first_posts")), "first")
             .join(counts.select(F.col("tag").alias("second"), F.col("posts").alias("second_posts")), "second"))
    either = F.col("first_posts") + F.col("second_posts") - F.col("posts_together")
    scored = pairs.withColumn("similarity", F.col("posts_together") / either)
    ways = F.array(*[F.struct(F.col(a).alias("tag"), F.col(b).alias("related_tag"), F.col(f"{a}_posts").alias("tag_posts"))
                     for a, b in (("first", "second"), ("second", "first"))])
    both = scored.select(F.inline(ways), "posts_together", "similarity")
    best = F.rank().over(Window.partitionBy("tag").orderBy(F.desc("similarity")))
    return both.withColumn("place", best).where(F.col("place") <= k).drop("place")
