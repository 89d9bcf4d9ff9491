"""What each posting account has posted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def poster_profiles(posts: DataFrame) -> DataFrame:
    """Posts, followers, countries, leading categories and active period of each account.

    ``posts`` has one row per post with ``poster_name, follower_count, category, country, post_time``.
    Accounts are told apart by their exact name; posts without one are left out.  Categories that share
    the highest number of posts are all listed, in order.

    Posts are first summed per account, category and country, partly before the shuffle, so an account with
    a tenth of all posts reaches its last task as a few rows.
    """
    period = (F.min("first_post_time").alias("first_post_time"), F.max("last_post_time").alias("last_post_time"))
    places = (posts.where(F.col("poster_name").isNotNull()).groupBy("poster_name", "category", "country")
              .agg(F.count("*").alias("posts"), F.max("follower_count").alias("follower_count"),
                   F.min("post_time").alias("first_post_time"), F.max("post_time").alias("last_post_time")))
    categories = places.groupBy("poster_name", "category").agg(
        F.sum("posts").alias("posts"), F.max("follower_count").alias("follower_count"),
        F.collect_set("country").alias("countries"), *period)
    accounts = categories.groupBy("poster_name").agg(
        F.sum("posts").alias("posts"), F.max("follower_count").alias("follower_count"),
        F.size(F.array_distinct(F.flatten(F.collect_list("countries")))).cast("bigint").alias("countries"),
        F.max(F.when(F.col("category").isNotNull(), F.col("posts"))).alias("most"),
        F.collect_list(F.when(F.col("category").isNotNull(), F.struct("category", "posts"))).alias("categories"), *period)
    leading = F.filter("categories", lambda c: c["posts"] == F.col("most"))
    return accounts.select("poster_name", "posts", "follower_count", "countries",
                           F.array_sort(F.transform(leading, lambda c: c["category"])).alias("top_categories"),
                           "first_post_time", "last_post_time")
