"""Reading records: numbers keep their text, and only a text that is one JSON object counts."""

import json

from pyspark.sql import functions as F

from feedyard.feeds import FEEDS
from feedyard.functions.wire import is_object, parse_record, parse_stream_envelope

GEO = FEEDS["geo"]


def parsed(spark, texts, parse=parse_record):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", parse(F.col("text"), GEO).alias("r"))
    return [r.r if r.ok else None for r in rows.select("r", is_object(F.col("r")).alias("ok")).orderBy("i").collect()]


def test_numbers_keep_the_text_they_were_written_in(spark):
    written = ["0.0005", "12.30", "-7", "1e-05", "1.50E+3", "0", "123456789012345678901234567890"]
    got = parsed(spark, [f'{{"ind": 1, "latitude": {n}, "country": "a 5, {n}"}}' for n in written])
    assert [(r.ind, r.latitude, r.country) for r in got] == [("1", n, f"a 5, {n}") for n in written]


def test_strings_stay_as_they_are(spark):
    # Made-up texts with everything that could be taken for a number or for the end of a string.
    strings = ['12.30', 'x "7" \\', '\\"latitude\\": 5', 'é \U0001f600 {"ind": 3}', '', '5:6,7', '\\' * 3, 'あ' * 30_000]
    got = parsed(spark, [json.dumps({"country": s, "other": [1, {"latitude": 2}], "ind": 4}) for s in strings])
    assert [(r.country, r.ind, r.latitude) for r in got] == [(s, "4", None) for s in strings]


def test_only_one_whole_object_counts(spark):
    bad = ['{"ind": 3}}', '{"ind": 4} {"ind": 5}', '{"ind": 4},{"ind": 5}', '{"ind": 3} x', '{"ind": 3', '[{"ind": 3}]', '"a"', "5",
           "null", "", " ", None, "<html>5</html>", '{"ind": 007}', '{5: 3}', '{"ind": 1 2}', '{"ind": -}']
    assert parsed(spark, bad) == [None] * len(bad)
    assert [r.ind for r in parsed(spark, [' {"ind": 3} \n', '{"ind": "3"}', "{}"])] == ["3", "3", None]


def test_envelopes_are_held_to_the_same(spark):
    good = '{"StreamName": "s", "Data": {"ind": 3, "latitude": 12.30}, "PartitionKey": "k"}'
    got = parsed(spark, [good, good + "}", good + good, '{"Data": 5}', good[:-1]], parse_stream_envelope)
    assert (got[0].Data.ind, got[0].Data.latitude, got[0].PartitionKey) == ("3", "12.30", "k")
    assert [r and r.Data for r in got[1:]] == [None] * 4
