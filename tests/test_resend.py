"""Records that never arrived intact are found and landed again."""

from compare import data_dir
from pyspark.sql import functions as F

from feedyard.feeds import FEEDS, SOURCE_TABLES, TOPIC_TABLES
from feedyard.plans import ingest, jobs


def test_lost_and_damaged_records_are_sent_once(spark, scratch):
    tables = f"{scratch}/tables"
    for feed, source in SOURCE_TABLES.items():
        rows = spark.read.parquet(f"{data_dir('odd')}/{source}.parquet").limit(60)
        key = FEEDS[feed].key
        rows = rows.dropDuplicates([key])
        rows.write.parquet(f"{tables}/{source}.parquet")
        ids = [r[0] for r in rows.select(key).orderBy(key).collect()]
        sent = ingest.encoded_records({feed: spark.read.parquet(f"{tables}/{source}.parquet")})
        # Made up for the test: the first record is lost, the second cut short, the third changed, the rest
        # arrive; the fourth also arrives changed.
        value = (F.when(F.col("ind") == ids[1], F.expr("left(value, length(value) - 1)"))
                 .when(F.col("ind") == ids[2], F.format_string('{"%s": %d}', F.lit(key), "ind")).otherwise(F.col("value")))
        extra = spark.createDataFrame([(f'{{"{key}": "{ids[3]}"}}',), (None,), ("[]",)], "value string")
        (sent.where(F.col("ind") != ids[0]).select(value.alias("value")).union(extra)
         .write.parquet(f"{tables}/{TOPIC_TABLES[feed]}.parquet"))
        if feed == "pin":
            expected = {(ids[0], "missing"), (ids[1], "missing"), (ids[2], "damaged")}
    found = jobs.resend_missing_records(spark, tables, landed_root=f"{scratch}/landed").collect()
    assert {(r.ind, r.reason) for r in found if r.feed == "pin"} == expected
    assert len(found) == 9 and all(r.topic_partition == r.ind % 6 for r in found)
    landed = {r.value for f in FEEDS for r in spark.read.text(f"{scratch}/landed/topics/feed.{f}").collect()}
    assert landed == {r.value for r in found}
    assert jobs.resend_missing_records(spark, tables, landed_root=f"{scratch}/landed").count() == 0


def test_counts_of_what_a_broker_gets(spark):
    sources = {"geo": spark.range(3), "user": spark.range(2)}
    assert {tuple(r) for r in ingest.published_counts(sources, "x").collect()} == {("x.geo", 3), ("x.user", 2)}
