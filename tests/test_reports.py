"""Reports on a small hand-checkable fixture: ties, NULLs, gaps and repeated keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedyard.plans import reports as R

# Made-up rows for the test: ind, category, poster, followers, country, post year, age,
# join year; "-" means the feed has no row for the key.
FIXTURE = [
    (1, "art", "ann", 100, "Chile", 2020, 24, 2015),
    (2, "art", "bob", 2000, "Chile", 2020, 25, 2015),
    (3, "travel", "ann", 300, "Chile", 2021, 35, 2016),
    (4, "art", "cy", 5000000, "Kenya", 2021, 36, 2016),
    (5, "diy", "di", 5000000, "Kenya", 2021, 50, 2016),
    (6, None, "ed", None, "Nepal", None, 51, 2017),
    (7, "diy", "flo", 40, "-", "-", 17, 2015),
    (8, "-", "-", "-", "Chile", 2020, None, 2017),
]


def tables(spark, repeat_first=False):
    rows = FIXTURE + ([FIXTURE[0]] if repeat_first else [])
    pin = [(r[0], r[1], r[2], r[3]) for r in rows if r[1] != "-"]
    geo = [(r[0], r[4], dt.datetime(r[5], 6, 1) if r[5] else None) for r in rows if r[4] != "-"]
    user = [(r[0], r[6], dt.datetime(r[7], 3, 1)) for r in rows]
    pin_df = spark.createDataFrame(pin, "ind long, category string, poster_name string, follower_count long")
    geo_df = spark.createDataFrame(geo, "ind long, country string, timestamp timestamp")
    user_df = spark.createDataFrame(user, "ind long, age int, date_joined timestamp")
    return pin_df, geo_df, user_df


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def feeds(spark):
    return tables(spark)


def test_category_counts_by_country(feeds):
    pin, geo, _ = feeds
    counts = R.category_counts_by_country(pin, geo)
    assert rows(counts) == [("Chile", "art", 2), ("Chile", "travel", 1), ("Kenya", "art", 1),
                            ("Kenya", "diy", 1), ("Nepal", None, 0)]
    assert rows(R.category_maxima_by_country(counts)) == [
        ("Chile", "travel", 2), ("Kenya", "diy", 1), ("Nepal", None, 0)]
    assert rows(R.top_category_by_country(counts)) == [
        ("Chile", "art", 2), ("Kenya", "art", 1), ("Kenya", "diy", 1), ("Nepal", None, 0)]


def test_category_counts_by_year(feeds):
    pin, geo, _ = feeds
    counts = R.category_counts_by_year(pin, geo)
    assert sorted(rows(counts), key=str) == sorted(
        [(None, None, 0), (2020, "art", 2), (2021, "art", 1), (2021, "diy", 1),
         (2021, "travel", 1)], key=str)
    assert [r[1] for r in rows(counts)] == [None, "art", "art", "diy", "travel"]
    assert rows(R.top_category_by_year(counts)) == [
        (None, None, 0), (2020, "art", 2), (2021, "art", 1), (2021, "diy", 1), (2021, "travel", 1)]


def test_posters_by_country(feeds):
    pin, geo, _ = feeds
    followers = R.poster_followers_by_country(pin, geo)
    assert rows(followers) == [("Chile", "ann", 300), ("Chile", "bob", 2000),
                               ("Kenya", "cy", 5000000), ("Kenya", "di", 5000000),
                               ("Nepal", "ed", None)]
    assert rows(R.top_poster_by_country(followers)) == [
        ("Chile", "bob", 2000), ("Kenya", "cy", 5000000), ("Kenya", "di", 5000000)]
    assert rows(R.top_poster_overall(followers)) == [("Kenya", "cy", 5000000)]
    assert rows(R.top_k_posters_by_followers(followers, 3)) == [
        (1, "Kenya", "cy", 5000000), (2, "Kenya", "di", 5000000), (3, "Chile", "bob", 2000)]
    assert len(rows(R.top_k_posters_by_followers(followers, 50))) == 5


def test_age_group_reports(feeds):
    pin, _, user = feeds
    counts = R.category_counts_by_age_group(pin, user)
    expected = [("18-24", "art", 1), ("18-24", "diy", 1), ("25-35", "art", 1),
                ("25-35", "travel", 1), ("36-50", "art", 1), ("36-50", "diy", 1), ("50+", None, 0)]
    assert sorted(rows(counts), key=str) == sorted(expected, key=str)
    assert rows(R.top_category_by_age_group(counts)) == expected
    assert rows(R.median_followers_by_age_group(pin, user)) == [
        ("18-24", 40), ("25-35", 300), ("36-50", 5000000), ("50+", None)]


def test_join_year_reports(feeds):
    pin, _, user = feeds
    assert rows(R.users_joined_by_year(user)) == [(2015, 3), (2016, 3), (2017, 2)]
    assert rows(R.median_followers_by_join_year(pin, user)) == [
        (2015, 100), (2016, 5000000), (2017, None)]
    assert rows(R.median_followers_by_age_group_and_join_year(pin, user)) == [
        ("18-24", 2015, 40), ("25-35", 2015, 2000), ("25-35", 2016, 300),
        ("36-50", 2016, 5000000), ("50+", 2017, None)]


def test_repeated_key_multiplies(spark):
    pin, geo, user = tables(spark, repeat_first=True)
    assert ("Chile", "art", 5) in rows(R.category_counts_by_country(pin, geo))
    assert (2015, 4) in rows(R.users_joined_by_year(user))
    assert (2020, "art", 5) in rows(R.top_category_by_year(R.category_counts_by_year(pin, geo)))
    by_age = R.category_counts_by_age_group(pin, user)
    top = [r for r in rows(R.top_category_by_age_group(by_age)) if r[0] == "18-24"]
    assert top == [("18-24", "art", 4)]
    assert ("18-24", "diy", 1) in rows(by_age)


def test_weighted_median_matches_brute_force(spark):
    """Per-key weights give the same median as expanding every joined row."""
    import random

    rng = random.Random(7)
    pin_rows, user_rows = [], []
    for k in range(60):
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            pin_rows.append((k, None, "p", rng.choice([None, 1, 5, 5, 9, 100, 7000])))
        for _ in range(rng.choice([0, 1, 1, 3])):
            user_rows.append((k, rng.choice([20, 30, 40, 60, None]), dt.datetime(2016, 1, 1)))
    pin = spark.createDataFrame(pin_rows, "ind long, category string, poster_name string, follower_count long")
    user = spark.createDataFrame(user_rows, "ind long, age int, date_joined timestamp")
    got = dict(rows(R.median_followers_by_age_group(pin, user)))
    joined = rows(pin.join(user, "ind").select(
        F.when(F.col("age") < 25, "18-24").when(F.col("age") < 36, "25-35")
         .when(F.col("age") < 51, "36-50").when(F.col("age").isNotNull(), "50+"),
        "follower_count"))
    want = {}
    for group in {g for g, _ in joined}:
        values = sorted(v for g, v in joined if g == group and v is not None)
        want[group] = values[(len(values) + 1) // 2 - 1] if values else None
    assert got == want
