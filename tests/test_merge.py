"""Keyed merges and de-duplication of deliveries."""

import datetime as dt
import os
from pathlib import Path

import pytest
from compare import data_dir, norm
from pyspark.sql import functions as F

from feedyard.feeds import FEEDS
from feedyard.operators.cleaning import clean_feed
from feedyard.operators import merge
from feedyard.operators.merge import dedupe_deliveries, latest_per_key, read_merged, upsert_latest
from feedyard.sources.topics import META, read_topic

ORDER = ["landed_at", "topic_partition", "record_offset"]


def multiset(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=str)


def files(table):
    return {str(p.relative_to(table)): p.stat().st_mtime_ns
            for p in Path(table).rglob("*.parquet")}


def test_latest_per_key_orders_by_time_then_partition_then_offset(spark):
    # Made-up deliveries for the test.
    t = dt.datetime(2026, 11, 2)
    rows = [(1, t, 0, 5, "a"), (1, t, 1, 2, "b"), (1, t, 1, 2, "b"), (2, t, 0, 1, "c"),
            (2, t + dt.timedelta(seconds=1), 0, 0, "d"), (None, t, 9, 9, "e")]
    df = spark.createDataFrame(rows, "ind long, landed_at timestamp, topic_partition int, record_offset long, v string")
    got = {r.ind: r.v for r in latest_per_key(df, "ind", ORDER).collect()}
    assert got == {1: "b", 2: "d"}


def test_upsert_in_two_batches_equals_one_merge(spark, scratch):
    topic = f"{data_dir('odd')}/pin_topic.parquet"
    rows = clean_feed(read_topic(spark, topic, FEEDS["pin"]), "pin", keep=META)
    early = rows.where(F.col("landed_at") < F.lit("2026-11-05").cast("timestamp"))
    late = rows.where(F.col("landed_at") >= F.lit("2026-11-05").cast("timestamp"))
    once = multiset(upsert_latest(spark, f"{scratch}/once", rows, "ind", ORDER, bucket_rows=200))
    table = f"{scratch}/twice"
    upsert_latest(spark, table, early, "ind", ORDER, bucket_rows=50)
    assert multiset(upsert_latest(spark, table, late, "ind", ORDER, bucket_rows=50)) == once
    # Merging old deliveries again changes nothing, also when buckets are dealt anew.
    assert multiset(upsert_latest(spark, table, early, "ind", ORDER, bucket_rows=5)) == once
    assert multiset(read_merged(spark, table)) == once
    assert len(once) == rows.where(F.col("ind").isNotNull()).select("ind").distinct().count()


def test_upsert_rewrites_only_touched_buckets(spark, scratch):
    t = dt.datetime(2026, 11, 2)
    base = spark.createDataFrame([(k, t, 0, k, f"v{k}") for k in range(200)],
                                 "ind long, landed_at timestamp, topic_partition int, record_offset long, v string")
    table = f"{scratch}/t"
    upsert_latest(spark, table, base, "ind", ORDER, bucket_rows=20)
    before = files(table)
    update = spark.createDataFrame([(7, t + dt.timedelta(hours=1), 0, 999, "new")], base.schema)
    got = {r.ind: r.v for r in upsert_latest(spark, table, update, "ind", ORDER, bucket_rows=20).collect()}
    after = files(table)
    assert before.items() <= after.items()  # no file was changed
    assert len({k.split("/")[2] for k in set(after) - set(before) if k.startswith("rows")}) == 1
    assert got[7] == "new" and len(got) == 200 and got[8] == "v8"


def test_a_large_bucket_is_written_by_many_tasks(spark, scratch):
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    rows = spark.range(20_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        merged = upsert_latest(spark, f"{scratch}/t", rows, "id", ["id"])  # all rows in one bucket
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    by_file = [r["count"] for r in merged.groupBy(F.input_file_name()).count().collect()]
    assert sum(by_file) == 20_000 and max(by_file) <= 5_000
    assert multiset(merged) == multiset(rows)


def test_a_merge_that_stops_halfway_changes_nothing(spark, scratch, monkeypatch):
    rows = spark.range(40).withColumn("at", F.col("id"))
    table, newer = f"{scratch}/t", rows.withColumn("at", F.lit(99).cast("long"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(merge, "_publish", stop)  # after all rows are written, before they count
        with pytest.raises(RuntimeError):
            upsert_latest(spark, table, rows, "id", ["at"])
    with pytest.raises(ValueError):
        read_merged(spark, table)
    upsert_latest(spark, table, rows, "id", ["at"], bucket_rows=10)
    with monkeypatch.context() as stopped:
        stopped.setattr(merge, "_publish", stop)
        with pytest.raises(RuntimeError):
            upsert_latest(spark, table, newer, "id", ["at"], bucket_rows=10)
    assert multiset(read_merged(spark, table)) == multiset(rows)
    assert multiset(upsert_latest(spark, table, newer, "id", ["at"], bucket_rows=10)) == multiset(newer)


def test_a_table_without_rows_keeps_its_columns(spark, scratch):
    none = spark.createDataFrame([], "id long, at long")
    assert upsert_latest(spark, f"{scratch}/t", none, "id", ["at"]).schema == none.schema
    assert upsert_latest(spark, f"{scratch}/t", spark.createDataFrame([(1, 2)], none.schema), "id", ["at"]).count() == 1


def test_dedupe_keeps_one_row_per_partition_and_offset(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/pin_topic.parquet")
    out = dedupe_deliveries(raw)
    assert out.count() == raw.select("topic_partition", "record_offset").distinct().count()
    assert out.groupBy("topic_partition", "record_offset").count().where("count > 1").count() == 0
    assert os.environ["TEST_DATA_DIR"]


def test_upsert_leaves_a_table_of_another_layout_alone(spark, scratch):
    rows = spark.range(40).withColumn("at", F.col("id"))
    rows.write.parquet(f"{scratch}/other")
    with pytest.raises(ValueError):
        upsert_latest(spark, f"{scratch}/other", rows.where("id < 3"), "id", ["at"])
    assert spark.read.parquet(f"{scratch}/other").count() == 40
