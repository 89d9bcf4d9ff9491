"""Scalar cleaning functions on hand-made edge cases, with ANSI mode on and off."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedyard.functions import columns as C


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


COUNTS = [
    ("0", 0), ("613", 613), ("25k", 25000), ("2M", 2000000), ("3000M", 3000000000),
    ("5 k", 5000), (" 12k", 12000), ("User Info Error", None), ("k", None), ("1,200", None),
    ("1.5k", 1500), ("25K", 25000), ("2m", 2000000), ("3B", None), ("-5k", None), ("", None),
    (None, None), ("1.9999999k", 1999), ("0.0000009m", 0), ("1.2345678m", 1234567),
    ("99999999999999999999k", None), ("9223372036854775807", 9223372036854775807),
    ("9223372036854775.807k", 9223372036854775807), ("9223372036854775808", None),
    ("12\tk", None), ("１２k", None),
]


def test_parse_count(session):
    got = one_column(session, [c for c, _ in COUNTS], C.parse_count)
    assert got == [want for _, want in COUNTS]


def test_to_int_and_to_long(session):
    values = ["7", " 42", "+7", "abc", "3000000000", "4.5", "42.0", "", None]
    assert one_column(session, values, C.to_int) == [7, 42, 7, None, None, None, None, None, None]
    assert one_column(session, values, C.to_long) == [
        7, 42, 7, None, 3000000000, None, None, None, None]


def test_blank_and_placeholder(session):
    assert one_column(session, ["", " ", "a", None], C.blank_to_null) == [None, " ", "a", None]
    got = one_column(session, ["Image src error.", "Image src error", None],
                     lambda c: C.placeholder_to_null(c, "Image src error."))
    assert got == [None, "Image src error", None]


def test_strip_text(session):
    got = one_column(session, ["Local save in /data/art", "a Local save in b", "x.y", None],
                     C.strip_text)
    assert got == ["/data/art", "a b", "x.y", None]


def test_parse_timestamp(session):
    values = ["01/02/2020, 03:04:05", "2020-01-02", "02/30/2020, 03:04:05", "1/2/2020, 03:04:05",
              "2020-01-02 03:04:05", "01/02/2020, 24:00:00", "12/31/2031, 23:59:59",
              "01/01/1970, 00:00:00", "01/02/2020, 03:04:05 ", None]
    got = one_column(session, values, C.parse_timestamp)
    want = [dt.datetime(2020, 1, 2, 3, 4, 5), None, None, None, None, None,
            dt.datetime(2031, 12, 31, 23, 59, 59), dt.datetime(1970, 1, 1), None, None]
    assert got == want


def test_parse_timestamp_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = one_column(spark, ["01/02/2020, 03:04:05"],
                         lambda c: F.unix_timestamp(C.parse_timestamp(c)))
        years = one_column(spark, ["01/01/2020, 01:00:00"],
                           lambda c: C.utc_year(C.parse_timestamp(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1577934245]
    assert years == [2020]


def test_coordinate_pair_and_full_name(session):
    df = session.createDataFrame(
        [("1.5", "-2.25", "Ada", "Lee"), (None, "3.0", None, "Lee"), ("x", None, None, None)],
        "lat string, lon string, first string, last string")
    rows = df.select(C.coordinate_pair(F.col("lat"), F.col("lon")).alias("c"),
                     C.full_name(F.col("first"), F.col("last")).alias("n")).collect()
    assert [r.c for r in rows] == [[1.5, -2.25], [None, 3.0], [None, None]]
    assert [r.n for r in rows] == ["Ada Lee", "Lee", ""]


def test_age_group(session):
    ages = [17, 24, 25, 35, 36, 50, 51, 150, 0, None]
    got = one_column(session, ages, C.age_group, "int")
    assert got == ["18-24", "18-24", "25-35", "25-35", "36-50", "36-50", "50+", "50+",
                   "18-24", None]


def test_wire_time(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 2, 3, 4, 5),)], "t timestamp_ntz")
    assert df.select(C.wire_time(F.col("t"), is_local=True)).first()[0] == "01/02/2020, 03:04:05"
    nulls = spark.createDataFrame([(None,)], "t timestamp_ntz")
    assert nulls.select(C.wire_time(F.col("t"), is_local=True)).first()[0] is None
    ts = spark.createDataFrame([(dt.datetime(2020, 1, 2, 3, 4, 5),)], "t timestamp")
    assert ts.select(C.wire_time(F.col("t"), is_local=False)).first()[0] == "01/02/2020, 03:04:05"


def test_only_decimal_text_is_a_number(spark):
    from feedyard.functions.columns import to_double

    rows = spark.createDataFrame([("1.5",), (" -2e3 ",), ("NaN",), ("1d",), ("",), (None,)], "t string")
    assert [r[0] for r in rows.select(to_double(rows.t)).collect()] == [1.5, -2000.0, None, None, None, None]
