"""Streaming jobs: equal to batch over the same records, restarts neither lose nor repeat."""

import os
from pathlib import Path

import pyarrow.parquet as pq
from compare import data_dir, norm
from pyspark.sql import functions as F

from feedyard.operators.cleaning import clean_feed
from feedyard.plans import reports as R
from feedyard.sources.streams import read_stream_table, stream_records
from feedyard.sources.topics import read_topic
from feedyard.streaming import incremental
from feedyard.streaming import reports as live
from feedyard.streaming.clean_tables import run_clean_stream

from feedyard.feeds import FEEDS


def split_table(table: str, folder: str, parts: int, start: int = 0, extra_rows=None) -> list[str]:
    """Writes a table's rows as ``parts`` files, in order, into ``folder``."""
    data = pq.read_table(table)
    os.makedirs(folder, exist_ok=True)
    size = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = data.slice(i * size, size)
        if extra_rows is not None and i == 0:
            import pyarrow as pa
            chunk = pa.concat_tables([chunk, pa.Table.from_pylist(extra_rows, schema=data.schema)])
        path = f"{folder}/part-{start + i:04d}.parquet"
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def multiset(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=str)


def test_stream_clean_table_equals_batch_and_restarts(spark, scratch):
    src = f"{data_dir('odd')}/geo_stream.parquet"
    incoming = f"{scratch}/incoming"
    # A made-up malformed envelope, which the stream must skip.
    bad = {"sequence_number": "1", "stream_name": "feed-geo", "shard_id": "s", "partition_key": "geo-data",
           "arrival_time": None, "data": '{"StreamName": "x", "Data": 5'}
    split_table(src, incoming, 3, extra_rows=[bad])
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    run_clean_stream(spark, incoming, "geo", table, ck, source_options={"maxFilesPerTrigger": "1"})
    first = multiset(spark.read.parquet(table))
    batch = clean_feed(stream_records(read_stream_table(spark, incoming), FEEDS["geo"]), "geo")
    assert first == multiset(batch)
    assert len(first) == len(multiset(batch))
    run_clean_stream(spark, incoming, "geo", table, ck)
    assert multiset(spark.read.parquet(table)) == first
    split_table(src, incoming, 1, start=10)
    run_clean_stream(spark, incoming, "geo", table, ck)
    assert len(multiset(spark.read.parquet(table))) == 2 * len(first)


def test_incremental_load_resumes_and_replays_safely(spark, scratch):
    topic = f"{data_dir('odd')}/user_topic.parquet"
    landing = f"{scratch}/landing"
    paths = split_table(topic, landing + "_all", 4)
    os.makedirs(landing)
    table, ck = f"{scratch}/clean", f"{scratch}/ck"
    for p in paths[:2]:
        os.link(p, f"{landing}/{Path(p).name}")
    incremental.load_topic_increment(spark, landing, "user", table, ck, max_files_per_trigger=1)
    for p in paths[2:]:
        os.link(p, f"{landing}/{Path(p).name}")
    incremental.load_topic_increment(spark, landing, "user", table, ck)
    # Forget that the last batch was committed: the restart replays it in place.
    last = max(int(p.name) for p in Path(ck, "commits").iterdir() if p.name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if Path(ck, "commits", name).exists():
            os.remove(Path(ck, "commits", name))
    incremental.load_topic_increment(spark, landing, "user", table, ck)
    loaded = incremental.read_loaded_table(spark, table).select(*FEEDS["user"].clean_columns)
    whole = clean_feed(read_topic(spark, topic, FEEDS["user"]), "user")
    assert multiset(loaded) == multiset(whole)


def test_live_category_counts_match_batch_in_any_arrival_order(spark, scratch):
    odd = data_dir("odd")
    pin_in, geo_in = f"{scratch}/pin", f"{scratch}/geo"
    out, ck = f"{scratch}/changes", f"{scratch}/ck"
    pin_parts = split_table(f"{odd}/pin_stream.parquet", pin_in + "_all", 3)
    geo_parts = split_table(f"{odd}/geo_stream.parquet", geo_in + "_all", 3)
    os.makedirs(pin_in)
    os.makedirs(geo_in)
    # Locations arrive before their posts for the first half of the run.
    for p in geo_parts[:2]:
        os.link(p, f"{geo_in}/{Path(p).name}")
    os.link(pin_parts[0], f"{pin_in}/{Path(pin_parts[0]).name}")
    live.run_category_counts_by_country(spark, pin_in, geo_in, out, ck)
    for p in pin_parts[1:]:
        os.link(p, f"{pin_in}/{Path(p).name}")
    os.link(geo_parts[2], f"{geo_in}/{Path(geo_parts[2]).name}")
    live.run_category_counts_by_country(spark, pin_in, geo_in, out, ck)
    live.run_category_counts_by_country(spark, pin_in, geo_in, out, ck)
    got = live.current_category_counts(spark, out)
    pin = clean_feed(stream_records(read_stream_table(spark, pin_in), FEEDS["pin"]), "pin")
    geo = clean_feed(stream_records(read_stream_table(spark, geo_in), FEEDS["geo"]), "geo")
    assert multiset(got) == multiset(R.category_counts_by_country(pin, geo))


def test_live_users_joined_by_year(spark, scratch):
    src = f"{data_dir('odd')}/user_stream.parquet"
    incoming, out, ck = f"{scratch}/in", f"{scratch}/updates", f"{scratch}/ck"
    split_table(src, incoming, 2)
    live.run_users_joined_by_year(spark, incoming, out, ck)
    split_table(src, incoming, 1, start=5)
    live.run_users_joined_by_year(spark, incoming, out, ck)
    got = live.current_users_joined_by_year(spark, out)
    users = clean_feed(stream_records(read_stream_table(spark, incoming), FEEDS["user"]), "user")
    want = R.users_joined_by_year(users)
    assert multiset(got) == multiset(want)
    assert sum(r.number_users_joined for r in got.collect()) == users.where(F.col("ind").isNotNull()).count()


def test_replayed_live_batch_counts_once(spark, scratch):
    """A second, identical attempt of a batch and a half-written one do not change the report."""
    out = f"{scratch}/changes"
    rows = [("Chile", "art", 3), ("Chile", None, 0), ("Kenya", "diy", 2)]
    df = spark.createDataFrame(rows, "country string, category string, category_count long")
    df.write.parquet(f"{out}/batch_id=0/attempt=b")
    df.write.parquet(f"{out}/batch_id=0/attempt=a")
    df.limit(1).write.parquet(f"{out}/batch_id=0/attempt=0")
    df.where("country = 'Kenya'").write.parquet(f"{out}/batch_id=1/attempt=c")
    got = sorted(map(tuple, live.current_category_counts(spark, out).collect()), key=str)
    assert got == sorted([("Chile", "art", 3), ("Chile", None, 0), ("Kenya", "diy", 4)], key=str)
