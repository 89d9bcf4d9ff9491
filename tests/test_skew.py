"""A hot key holding a third of all rows: results stay whole and exact, without m*n rows."""

import datetime as dt

from pyspark.sql import functions as F

from feedyard.operators.merge import dedupe_deliveries, latest_per_key
from feedyard.plans import reports as R

HOT = 3000


def feeds(spark):
    """Made-up feeds for the test: key 7 holds half of each feed's rows."""
    posts = spark.range(0, 6000).select(
        F.when(F.col("id") < HOT, F.lit(7)).otherwise(F.col("id") + 100).alias("ind"),
        F.when(F.col("id") % 3 == 0, "art").otherwise("diy").alias("category"),
        F.lit("Harbor").alias("poster_name"),
        (F.col("id") % 50).alias("follower_count"))
    places = spark.range(0, 6000).select(
        F.when(F.col("id") < HOT, F.lit(7)).otherwise(F.col("id") + 100).alias("ind"),
        F.lit("Chile").alias("country"),
        F.lit(dt.datetime(2020, 5, 1)).cast("timestamp").alias("timestamp"))
    users = spark.range(0, 6000).select(
        F.when(F.col("id") < HOT, F.lit(7)).otherwise(F.col("id") + 100).alias("ind"),
        F.lit(30).alias("age"), F.lit(dt.datetime(2016, 1, 1)).cast("timestamp").alias("date_joined"))
    return posts, places, users


def test_hot_key_counts_every_pair(spark):
    posts, places, _ = feeds(spark)
    got = {(r.country, r.category): r.category_count
           for r in R.category_counts_by_country(posts, places).collect()}
    hot_art = sum(1 for i in range(HOT) if i % 3 == 0)
    cold_art = sum(1 for i in range(HOT, 6000) if i % 3 == 0)
    assert got[("Chile", "art")] == hot_art * HOT + cold_art
    assert got[("Chile", "diy")] == (HOT - hot_art) * HOT + (3000 - cold_art)


def test_hot_key_median_is_weighted(spark):
    posts, _, users = feeds(spark)
    got = R.median_followers_by_age_group(posts, users).collect()
    values = []
    for i in range(6000):
        values.extend([i % 50] * (HOT if i < HOT else 1))
    values.sort()
    assert [(r.age_group, r.median_follower_count) for r in got] == [
        ("25-35", values[(len(values) + 1) // 2 - 1])]


def test_hot_copies_collapse_map_side(spark):
    t = dt.datetime(2026, 11, 2)
    rows = spark.range(0, 9000).select(
        F.when(F.col("id") < HOT, F.lit(1)).otherwise(F.col("id") % 5).cast("int").alias("topic_partition"),
        F.when(F.col("id") < HOT, F.lit(0)).otherwise(F.col("id")).alias("record_offset"),
        F.lit(t).cast("timestamp").alias("landed_at"), F.lit("{}").alias("value"))
    assert dedupe_deliveries(rows).count() == 1 + (9000 - HOT)
    latest = latest_per_key(rows.withColumn("ind", F.lit(1)), "ind",
                            ["landed_at", "topic_partition", "record_offset"]).collect()
    assert len(latest) == 1 and latest[0].record_offset == 8999


def test_joined_table_splits_the_hot_key(spark):
    """With broadcast off, adaptive execution splits the hot key's join partition."""
    from feedyard.operators.joins import posts_with_geo

    hot, cold = 2000, 4000
    key = F.when(F.col("id") < hot, F.lit(7)).otherwise(F.col("id") + 100)
    pin = spark.range(0, hot + cold).select(
        key.alias("ind"), F.lit("u").alias("unique_id"),
        F.sha2(F.col("id").cast("string"), 256).alias("title"),
        F.lit(None).cast("string").alias("description"), (F.col("id") % 50).alias("follower_count"),
        F.lit("Harbor").alias("poster_name"), F.lit(None).cast("string").alias("tag_list"),
        F.lit("image").alias("is_image_or_video"), F.lit(None).cast("string").alias("image_src"),
        F.lit(None).cast("string").alias("save_location"), F.lit("art").alias("category"))
    geo = spark.range(0, hot + cold).select(
        key.alias("ind"), F.lit("Chile").alias("country"),
        F.array(F.lit(1.0), F.lit(2.0)).alias("coordinates"),
        F.lit(dt.datetime(2020, 5, 1)).cast("timestamp").alias("timestamp"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = posts_with_geo(pin.repartition(8), geo.repartition(8))
        run = joined._jdf.queryExecution()
        assert run.toRdd().count() == hot * hot + cold
        plan = run.executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan


def test_wide_table_deals_a_hot_key_to_many_tasks(spark, scratch):
    """Made-up feeds: key 7 is held 50, 40 and 30 times, the others once; NULL keys and lone keys drop out."""
    from feedyard.operators.joins import PIN_COLUMNS, posts_enriched

    def feed(hot, lone):
        key = F.when(F.col("id") < hot, F.lit(7)).when(F.col("id") == hot, F.lit(None)).when(
            F.col("id") == hot + 1, F.lit(lone)).otherwise(F.col("id") - hot + 100)
        return spark.range(hot + 20).withColumn("ind", key.cast("long"))

    own = F.col("id").cast("string")
    pin = feed(50, 1).select("ind", own.alias("unique_id"), *[
        F.lit(None).cast("long" if c == "follower_count" else "string").alias(c) for c in PIN_COLUMNS[2:]])
    geo = feed(40, 2).select("ind", own.alias("country"), F.array(F.lit(1.0), F.lit(2.0)).alias("coordinates"),
                             F.lit(dt.datetime(2020, 5, 1)).cast("timestamp").alias("timestamp"))
    user = feed(30, 3).select("ind", own.alias("user_name"), F.lit(30).alias("age"),
                              F.lit(dt.datetime(2016, 1, 1)).cast("timestamp").alias("date_joined"))
    posts_enriched(pin, geo, user, f"{scratch}/feeds", task_rows=1000).write.parquet(f"{scratch}/out")
    out = spark.read.parquet(f"{scratch}/out")
    rows = [tuple(r) for r in out.select("ind", "unique_id", "country", "user_name").collect()]
    assert sorted(rows) == sorted([(7, str(p), str(g), str(u)) for p in range(50) for g in range(40) for u in range(30)]
                                  + [(100 + i, str(50 + i), str(40 + i), str(30 + i)) for i in range(2, 20)])
    assert {(r.age_group, r.post_year, r.year_joined) for r in out.select("age_group", "post_year", "year_joined").distinct().collect()} == {
        ("25-35", 2020, 2016)}
    by_task = [r["count"] for r in out.where("ind = 7").groupBy(F.input_file_name()).count().collect()]
    assert max(by_task) < 60_000 / 8


def test_live_counts_with_a_hot_key(spark, scratch):
    """Made-up stream records: key 7 holds a third of both streams, arriving over two runs."""
    import json
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from feedyard.streaming import reports as live

    def envelope(stream, record):
        return json.dumps({"StreamName": "x", "Data": record, "PartitionKey": f"{stream}-data"})

    def rows(stream, start, count, hot):
        out = []
        for i in range(start, start + count):
            key = 7 if i % 3 == 0 else 1000 + i
            record = ({"index": key, "category": "art" if hot else "diy"} if stream == "pin"
                      else {"ind": key, "country": "Chile"})
            out.append({"sequence_number": str(i), "stream_name": f"feed-{stream}", "shard_id": "s",
                        "partition_key": f"{stream}-data", "arrival_time": None,
                        "data": envelope(stream, record)})
        return pa.Table.from_pylist(out)

    for stream in ("pin", "geo"):
        os.makedirs(f"{scratch}/{stream}")
    pq.write_table(rows("pin", 0, 300, True), f"{scratch}/pin/a.parquet")
    pq.write_table(rows("geo", 0, 150, True), f"{scratch}/geo/a.parquet")
    live.run_category_counts_by_country(spark, f"{scratch}/pin", f"{scratch}/geo", f"{scratch}/out", f"{scratch}/ck")
    pq.write_table(rows("geo", 150, 150, True), f"{scratch}/geo/b.parquet")
    live.run_category_counts_by_country(spark, f"{scratch}/pin", f"{scratch}/geo", f"{scratch}/out", f"{scratch}/ck")
    got = {(r.country, r.category): r.category_count
           for r in live.current_category_counts(spark, f"{scratch}/out").collect()}
    # 100 hot posts pair with 100 hot locations; the 200 other keys are in both streams once.
    assert got == {("Chile", "art"): 100 * 100 + 200}
