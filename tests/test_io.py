"""Round trips through the wire formats, landed topics, streams and delimited text."""

import datetime as dt
import json

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from feedyard.feeds import FEEDS, SOURCE_TABLES
from feedyard.functions.wire import batch_envelope_records
from feedyard.plans import ingest, jobs
from feedyard.sources.delimited import read_delimited, write_delimited
from feedyard.sources.publish import publish_records
from feedyard.sources.tables import load_table
from feedyard.sources.topics import read_landed_topic


def expected_records(spark, tables, feed):
    """Source rows as the producer sends them: wire times, every key present."""
    df = load_table(spark, tables, SOURCE_TABLES[feed])
    out = {}
    for row in df.collect():
        rec = {}
        for name in FEEDS[feed].fields:
            v = row[name]
            rec[name] = v.strftime("%m/%d/%Y, %H:%M:%S") if isinstance(v, dt.datetime) else v
        out[rec[FEEDS[feed].key]] = rec
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_batch_envelopes_wrap_each_record_once(spark, tables):
    folder = data_dir(tables)
    env = jobs.encode_batch_envelopes(spark, folder).collect()
    for feed in FEEDS:
        want = expected_records(spark, folder, feed)
        got = {r.ind: json.loads(r.envelope) for r in env if r.feed == feed}
        assert set(got) == set(want)
        for key, envelope in got.items():
            assert list(envelope) == ["records"] and len(envelope["records"]) == 1
            record = envelope["records"][0]["value"]
            assert record == want[key]
            assert list(record) == list(FEEDS[feed].fields)


def test_ingest_to_topics_lands_every_row_once(spark, scratch):
    folder = data_dir("odd")
    landed = jobs.ingest_sources_to_topics(spark, folder, partitions=6, out=scratch).collect()
    for feed in FEEDS:
        want = expected_records(spark, folder, feed)
        got = [r for r in landed if r.feed == feed]
        assert len(got) == len(want) == len({r.ind for r in got})
        for r in got:
            assert r.topic_partition == r.ind % 6
            assert json.loads(r.value) == want[r.ind]
    # The landed folders read back through the topic reader, one partition at a time.
    part0 = read_landed_topic(spark, scratch, "feed.geo", FEEDS["geo"], partitions=[0])
    keys = [int(r.ind) for r in part0.collect()]
    assert keys and all(k % 6 == 0 for k in keys)


def test_ingest_to_streams(spark, scratch):
    folder = data_dir("sf0.001")
    sent = jobs.ingest_sources_to_streams(spark, folder, prefix="feed", out=scratch).collect()
    for feed in FEEDS:
        want = expected_records(spark, folder, feed)
        got = [r for r in sent if r.feed == feed]
        assert len(got) == len(want)
        for r in got:
            env = json.loads(r.data)
            assert r.stream_name == f"feed-{feed}"
            assert r.partition_key == f"{feed}-data" == env["PartitionKey"]
            assert env["Data"] == want[r.ind]


def test_stream_key_column(spark):
    src = {"geo": load_table(spark, data_dir("sf0.001"), "geo_source")}
    env = ingest.stream_envelopes(src, prefix="s", key_column="ind").limit(5).collect()
    assert all(r.partition_key == str(r.ind) == json.loads(r.data)["PartitionKey"] for r in env)


def test_batch_envelope_decoding(spark):
    df = spark.createDataFrame(
        [('{"records":[{"value":{"ind":1,"x":"a"}},{"value":{"ind":2}}]}',), ("junk",)], "e string")
    got = df.select(F.explode(batch_envelope_records(F.col("e")))).collect()
    assert [json.loads(r[0]) for r in got] == [{"ind": 1, "x": "a"}, {"ind": 2}]


def test_delimited_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up names with separators, quotes, blanks and non-ASCII text.
    rows = [(1, 'Ann, "Jr"', " Lee ", 30, dt.datetime(2020, 1, 2, 3, 4, 5)),
            (2, "Zoë 東京 🌿", "", None, None),
            (3, None, "O'Neil;x", 150, dt.datetime(1970, 1, 1))]
    users = spark.createDataFrame(rows, "ind long, first_name string, last_name string, age long, date_joined timestamp_ntz")
    for sep in [",", ";", "|"]:
        path = f"{scratch}/csv{ord(sep)}"
        from feedyard.functions.wire import record_struct
        write_delimited(users.select(record_struct(users, FEEDS["user"]).alias("r")).select("r.*"),
                        path, sep=sep)
        back = sorted(read_delimited(spark, path, list(FEEDS["user"].fields), sep=sep).collect())
        assert back[0] == ("1", 'Ann, "Jr"', " Lee ", "30", "01/02/2020, 03:04:05")
        assert back[1][:3] == ("2", "Zoë 東京 🌿", back[1][2]) and back[1][2] in ("", None)
        assert back[1][3:] == (None, None)
        assert back[2] == ("3", None, "O'Neil;x", "150", "01/01/1970, 00:00:00")


def test_read_delimited_export_matches_source(spark, scratch):
    folder = data_dir("odd")
    got = {r.ind: r for r in jobs.read_delimited_export(spark, folder, out=scratch + "/csv").collect()}
    want = expected_records(spark, folder, "user")
    assert len(got) == len(want)
    for key, rec in want.items():
        row = got[str(key)]
        for name in ("first_name", "last_name"):
            assert row[name] == rec[name] or (rec[name] == "" and row[name] is None)
        assert row.age == (None if rec["age"] is None else str(rec["age"]))
        assert row.date_joined == rec["date_joined"]


def test_publish_records_to_files(spark, scratch):
    df = spark.createDataFrame([("a.pin", "1", "{}"), ("a.geo", "2", "{}"), ("a.pin", "3", "{}")],
                               "destination string, key string, value string")
    publish_records(df, scratch, fmt="json")
    back = spark.read.json(scratch).groupBy("destination").count().collect()
    assert dict((r.destination, r["count"]) for r in back) == {"a.pin": 2, "a.geo": 1}
    counts = jobs.publish_records_to_broker(spark, data_dir("sf0.001"), target=scratch + "/b")
    assert {r.destination: r.records for r in counts.collect()} == {
        "feed.pin": 200, "feed.geo": 200, "feed.user": 200}


def test_topic_reader_sets_rejects_aside(spark, scratch):
    from feedyard.sources.topics import staged_rejects

    folder = data_dir("odd")
    records = jobs.read_user_topic(spark, folder, out=scratch + "/all")
    raw = load_table(spark, folder, "user_topic")
    aside = staged_rejects(spark, scratch + "/all")
    assert records.count() + aside.count() == raw.count()
    assert aside.where("value IS NOT NULL AND value LIKE '{%' AND value LIKE '%}'").count() == 0
    assert aside.where("record_offset IS NULL OR topic_partition IS NULL").count() == 0
    part = jobs.read_user_topic(spark, folder, partitions=[2], out=scratch + "/p2")
    assert {r.topic_partition for r in part.collect()} == {2}


def test_command_line_runs_a_job(spark, scratch):
    from feedyard.__main__ import job_names, main

    assert "batch_reports_run" in job_names() and "clean_pin" in job_names()
    main(["users_joined_by_year", data_dir("sf0.001"), "--out", scratch + "/years"])
    assert spark.read.parquet(scratch + "/years").count() > 0


def test_kafka_rows_map_to_the_topic_layout(spark):
    from feedyard.sources.topics import kafka_topic_rows, topic_records

    # Made-up rows shaped like Spark's Kafka source.
    kafka = spark.createDataFrame(
        [(b"1", b'{"ind": 5, "timestamp": "01/02/2020, 03:04:05", "country": "Chile"}', "feed.geo", 3, 17,
          dt.datetime(2026, 11, 2), 0),
         (None, b"<html>502</html>", "feed.geo", 3, 18, dt.datetime(2026, 11, 2), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    rows = topic_records(kafka_topic_rows(kafka), FEEDS["geo"]).collect()
    assert [(r.topic_partition, r.record_offset, r.ind, r.country) for r in rows] == [(3, 17, "5", "Chile")]


def test_stream_connector_columns_map_to_the_layout(spark):
    from feedyard.sources.streams import stream_records, stream_rows

    # Made-up rows shaped like a stream connector's output.
    raw = spark.createDataFrame(
        [("feed-user", b'{"StreamName": "x", "Data": {"ind": "9", "age": 41}, "PartitionKey": "k"}',
          "k", "000123", dt.datetime(2026, 11, 2), "shard-1")],
        "streamName string, data binary, partitionKey string, sequenceNumber string, approximateArrivalTimestamp timestamp, shardId string")
    mapped = stream_rows(raw, {"stream_name": "streamName", "data": "data", "partition_key": "partitionKey",
                               "sequence_number": "sequenceNumber", "arrival_time": "approximateArrivalTimestamp",
                               "shard_id": "shardId"})
    rows = stream_records(mapped, FEEDS["user"]).collect()
    assert [(r.ind, r.age, r.first_name) for r in rows] == [("9", "41", None)]


def test_text_after_the_record_is_not_a_record(spark):
    from feedyard.sources.streams import stream_records
    from feedyard.sources.topics import decode_topic

    # Made-up values: a complete record, trailing junk, blanks after the brace.
    values = ['{"ind": 1}', '{"ind": 2} junk', '{"ind": 5}  \n']
    topic = spark.createDataFrame([(v,) for v in values], "value string")
    status = [r._status for r in decode_topic(topic, FEEDS["geo"]).collect()]
    assert status == ["ok", "not_object", "ok"]
    envs = spark.createDataFrame(
        [("feed-geo", '{"Data": {"ind": 1}}'), ("feed-geo", '{"Data": {"ind": 2}} x')],
        "stream_name string, data string")
    assert [r.ind for r in stream_records(envs, FEEDS["geo"]).collect()] == ["1"]


def test_envelopes_decode_back_to_their_records(spark):
    from feedyard.functions.wire import batch_envelope, decode_envelope, format_temporals, stream_envelope

    src = load_table(spark, data_dir("odd"), "geo_source")
    want = sorted(map(tuple, format_temporals(src).select(
        *[F.col(c).cast("string") for c in FEEDS["geo"].fields]).collect()), key=str)
    wrapped = src.select(batch_envelope(src, FEEDS["geo"]).alias("value"))
    got = sorted(map(tuple, decode_envelope(wrapped, FEEDS["geo"], "batch").collect()), key=str)
    assert [r[0] for r in got] == [r[0] for r in want] and len(got) == src.count()
    assert [(r[1], r[4]) for r in got] == [(r[1], r[4]) for r in want]
    streamed = src.select(stream_envelope(src, FEEDS["geo"], F.lit("feed-geo"), F.lit("geo-data"))
                          .alias("value"))
    assert sorted(map(tuple, decode_envelope(streamed, FEEDS["geo"], "stream").collect()),
                  key=str) == got


def test_bounds_query_quotes_the_key_as_the_database_asks(spark):
    from feedyard.sources.jdbc import bounds_query, read_properties

    query = bounds_query(spark, "jdbc:mysql://db/posts", "pin_data", "index")
    assert query == "(SELECT MIN(`index`) AS lo, MAX(`index`) AS hi FROM pin_data) b"
    assert read_properties({"user": "u"}) == {"preferTimestampNTZ": "true", "user": "u"}
