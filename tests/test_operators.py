"""Ranking and median operators against brute force on made-up rows."""

import random

import pytest

from feedyard.operators.quantiles import group_median
from feedyard.operators.ranking import join_to_group_max, slice_rows, top_per_group
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def scores(spark):
    """Made-up grouped scores with NULL groups and values."""
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.choice(["x", "y", "z", None]),
             rng.choice([None, 1, 2, 2, 3, 3, 3])) for _ in range(300)]
    return spark.createDataFrame(rows, "g string, item string, v long")


def test_join_back_equals_rank(scores):
    a = sorted(map(tuple, top_per_group(scores, ["g"], "v").collect()), key=str)
    b = sorted(map(tuple, join_to_group_max(scores, ["g"], "v").collect()), key=str)
    assert a == b and len(a) > 0
    assert {r[0] for r in a} == {"a", "b", None}


def test_group_median(scores):
    rows = scores.collect()
    exact = {r.g: r.m for r in group_median(scores, ["g"], "v", "m", exact=True).collect()}
    approx = {r.g: r.m for r in group_median(scores, ["g"], "v", "m").collect()}
    for g in {r.g for r in rows}:
        values = sorted(r.v for r in rows if r.g == g and r.v is not None)
        n = len(values)
        assert exact[g] == values[(n + 1) // 2 - 1]
        ranks = [i + 1 for i, v in enumerate(values) if v == approx[g]]
        assert any(abs(r - (n + 1) // 2) <= -(-n // 10000) for r in ranks)


def test_slice_rows(spark):
    df = spark.range(0, 1000, 7).withColumnRenamed("id", "k")
    got = slice_rows(df, [F.col("k")], 10, 5).collect()
    assert [(r.position, r.k) for r in got] == [(10 + i, 7 * (10 + i)) for i in range(5)]
    assert slice_rows(df, [F.col("k")], 5000, 5).count() == 0


def test_value_bucket_keeps_order(spark):
    from feedyard.operators.quantiles import value_bucket

    values = sorted({0, 1, 5, 9, 10, 99, 100, 101, 999, 1000, 1001, 25000, 25999, 26000,
                     2 ** 31, 2 ** 31 + 1, 10 ** 15, 2 ** 62, -1, -5, -10, -999, -1000,
                     9223372036854775807, -9223372036854775808})
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r.b for r in df.select(value_bucket(F.col("v")).alias("b")).orderBy("v").collect()]
    assert got == sorted(got)
    assert len(set(got)) > len(values) // 2


def test_weighted_median_with_wide_values(spark):
    from feedyard.operators.quantiles import weighted_lower_median

    rng = random.Random(11)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, rng.randrange(0, 10 ** rng.randrange(1, 12))]),
             rng.randrange(1, 4)) for _ in range(400)]
    rows.append(("only-null", None, 3))
    df = spark.createDataFrame(rows, "g string, v long, w long")
    got = {r.g: r.m for r in weighted_lower_median(df, ["g"], "v", "w", "m").collect()}
    for g in {r[0] for r in rows}:
        expanded = sorted(v for gg, v, w in rows if gg == g and v is not None for _ in range(w))
        want = expanded[(len(expanded) + 1) // 2 - 1] if expanded else None
        assert got[g] == want, g


def test_delivery_lateness_in_small_blocks_matches_one_pass(spark):
    """Blocks of 7 offsets give the same answer as one running maximum per partition."""
    import datetime as dt

    from feedyard.operators.quality import delivery_lateness

    rng = random.Random(5)
    t0 = dt.datetime(2026, 11, 2)
    # Made-up deliveries: mostly in order, some landing minutes or hours late, some copies.
    rows = []
    for part in range(3):
        clock = t0
        for off in range(200):
            clock += dt.timedelta(seconds=rng.randrange(1, 30))
            landed = clock - dt.timedelta(seconds=rng.choice([0] * 20 + [90, 4000]))
            rows.extend([(part, off, landed, "{}")] * rng.choice([1, 1, 2]))
    df = spark.createDataFrame(rows, "topic_partition int, record_offset long, landed_at timestamp, value string")
    got = {r.topic_partition: r for r in delivery_lateness({"pin": df}, block=7).collect()}
    for part in range(3):
        seen = sorted({(o, t) for p, o, t, _ in rows if p == part})
        prior, lags = None, []
        for _, t in seen:
            if prior is not None and t < prior:
                lags.append((prior - t).total_seconds())
            prior = t if prior is None else max(prior, t)
        r = got[part]
        assert (r.records, r.out_of_order) == (len(seen), len(lags))
        assert r.late_over_minute == sum(1 for x in lags if x > 60)
        assert r.late_over_hour == sum(1 for x in lags if x > 3600)
        assert r.max_lag_seconds == (max(lags) if lags else None)


def test_slice_by_key_far_offsets_match_direct(spark):
    from feedyard.operators.ranking import slice_by_key

    rng = random.Random(9)
    keys = rng.sample(range(10 ** 12), 5000)
    df = spark.createDataFrame([(k, f"r{k}") for k in keys], "k long, v string").repartition(6)
    ordered = sorted(keys)
    for offset, n in [(0, 5), (2500, 40), (4990, 30), (7000, 5)]:
        got = [(r.position, r.k) for r in
               slice_by_key(df, "k", offset, n, parts=8).collect()]
        assert got == [(offset + i, k) for i, k in enumerate(ordered[offset:offset + n])]
