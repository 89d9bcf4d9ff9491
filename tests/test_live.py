"""Jobs that keep results current while records arrive: any order, any batch size, stops and restarts."""

import json
import time
from datetime import datetime, timedelta, timezone

import pytest
from compare import norm

from feedyard.feeds import STREAM_SCHEMA
from feedyard.streaming import answers, health

START = datetime(2024, 5, 1, 10, 59, tzinfo=timezone.utc)


def envelope(feed, number, record, minutes=0):
    """A made-up stream row."""
    data = record if isinstance(record, str) else json.dumps({"StreamName": "feed-pin", "Data": record, "PartitionKey": "k"})
    return (f"{number:05d}", f"feed-{feed}", "shard-0", f"{feed}-data", START + timedelta(minutes=minutes), data)


def post(ind, category, followers, poster="Ann"):
    return {"index": ind, "category": category, "follower_count": followers, "poster_name": poster}


POSTS = [envelope("pin", i, r) for i, r in enumerate(
    [post(1, "art", "5"), post(2, "art", "2k", "Bo"), post(2, "diy", "7", "Bo"), post(3, "diy", None), post(9, "lost", "1M")])]
PLACES = [envelope("geo", i, {"ind": ind, "timestamp": f"03/04/{year}, 10:00:00", "country": country}) for i, (ind, year, country) in
          enumerate([(1, 2020, "Peru"), (2, 2020, "Peru"), (2, 2021, "Chad"), (3, 2021, None)])]
USERS = [envelope("user", i, {"ind": ind, "age": age, "date_joined": f"01/02/{year}, 00:00:00"}) for i, (ind, age, year) in
         enumerate([(1, 20, 2016), (2, 30, 2016), (3, 30, 2017), ("none", 40, 2018)])]

EXPECTED = {
    (1, "Peru", None, None, "art", None, 2), (1, "Chad", None, None, "art", None, 1), (1, "Chad", None, None, "diy", None, 1),
    (1, None, None, None, "diy", None, 1),
    (2, None, 2020, None, "art", None, 2), (2, None, 2021, None, "diy", None, 2),
    (3, "Peru", None, None, None, "Bo", 2000), (3, "Chad", None, None, None, "Bo", 2000),
    (4, None, None, "18-24", "art", None, 1), (4, None, None, "25-35", "diy", None, 2),
    (5, None, None, "18-24", None, None, 5), (5, None, None, "25-35", None, None, 7),
    (6, None, 2016, None, None, None, 2), (6, None, 2017, None, None, None, 1), (6, None, 2018, None, None, None, 0),
    (7, None, 2016, None, None, None, 7), (7, None, 2017, None, None, None, None),
    (8, None, 2016, "18-24", None, None, 5), (8, None, 2016, "25-35", None, None, 7), (8, None, 2017, "25-35", None, None, None),
}


@pytest.fixture()
def arrive(spark, scratch):
    """Lets rows arrive on a feed's stream."""
    def write(feed, rows):
        spark.createDataFrame(rows, STREAM_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/{feed}")

    write.sources = {feed: f"{scratch}/{feed}" for feed in ("pin", "geo", "user")}
    return write


def rows_of(df):
    return sorted((tuple(norm(v) for v in row) for row in df.collect()), key=str)


def test_answers_do_not_depend_on_arrival(spark, scratch, arrive):
    def run():
        answers.run_reports(spark, arrive.sources, f"{scratch}/out", f"{scratch}/checkpoint")
        return rows_of(answers.current_answers(spark, f"{scratch}/out"))

    arrive("pin", [])
    arrive("geo", PLACES[1:])
    arrive("user", USERS[:2])
    assert {row[0] for row in run()} == {6}  # no posts yet, only sign-ups
    arrive("pin", POSTS)
    arrive("geo", PLACES[:1])
    arrive("user", USERS[2:])
    assert run() == sorted(EXPECTED, key=str)
    assert run() == sorted(EXPECTED, key=str)  # nothing new


def test_a_batch_that_stopped_halfway_is_not_read(spark, scratch):
    out = f"{scratch}/out"
    assert answers.current_answers(spark, out).count() == 0
    spark.range(3).write.parquet(f"{out}/batches/0-stopped/totals")
    assert answers.current_answers(spark, out).count() == 0


def test_health_counts_late_and_repeated_rows_in_their_own_hour(spark, scratch, arrive):
    late = envelope("pin", 2, post("1", "art", "5"), minutes=-1)
    next_hour = envelope("pin", 3, post(1, "art", "5"), minutes=1)
    broken = envelope("pin", 4, '{"StreamName": "feed-pin", "Data": {', minutes=1)
    for feed in arrive.sources:
        arrive(feed, [])
    arrive("pin", [POSTS[0], next_hour, broken, broken])
    query = health.run_feed_health(spark, arrive.sources, f"{scratch}/out", f"{scratch}/checkpoint", interval="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
        arrive("pin", [late, POSTS[0]])
        time.sleep(1)
        query.processAllAvailable()
    finally:
        query.stop()
    arrive("pin", [broken])
    health.run_feed_health(spark, arrive.sources, f"{scratch}/out", f"{scratch}/checkpoint")
    assert rows_of(health.current_feed_health(spark, f"{scratch}/out")) == [
        ("pin", "2024-05-01T10:00:00", 3, 2, 0, 1), ("pin", "2024-05-01T11:00:00", 4, 2, 1, 1)]
