"""The scheduled batch run: landed topics -> clean tables -> every report.

1. Each topic is read with the feed's declared all-text schema (every
   partition unless ``partitions`` is given) and parsed once.
2. One write per feed stores the clean rows in ``clean/<feed>/`` with a
   ``_status`` partition: ``ok``, ``bad_key`` (a record with an unusable key;
   it stays in the clean table with a NULL key) and ``not_object`` (not a
   record).  ``bad_key`` and ``not_object`` folders keep the raw value: they
   are the set-aside records, and a bad record never stops the run.
3. Two pair tables are built once from the stored clean tables and stored:
   joined row counts per key for posts with locations and posts with users,
   carrying every value the reports group on.  The feeds are thus joined
   twice in total, and a lost executor costs a re-read, not a re-parse.
4. Every report is one aggregation over a stored pair table (or the clean
   user table) and is written to ``reports/<name>/``.

Every run writes into its own new folder and never removes anything, so a
scheduled rerun over the same topics gives the same tables beside the earlier
ones.  Independent writes (the three feeds, the two pair tables, the
reports) are submitted from a few driver threads at once, so small jobs share
the cluster instead of queueing behind each other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.sources.tables import read_partitioned, write_partitioned
from feedyard.feeds import FEEDS
from feedyard.operators.cleaning import clean_feed
from feedyard.plans.reports import posts_geo_pairs, posts_user_pairs, reports_from_pairs
from feedyard.sources.topics import META, decode_topic, record_columns, select_partitions

CLEAN_STATUSES = ("ok", "bad_key")


def staged_clean_rows(raw: DataFrame, feed: str) -> DataFrame:
    """Every topic row parsed once and cleaned, with its ``_status``.

    Rows that are not records keep their raw ``value``; records do not carry it.
    """
    spec = FEEDS[feed]
    decoded = decode_topic(raw, spec).select(
        *META, "value", "_status", *record_columns(spec))
    kept_value = F.when(F.col("_status") != "ok", F.col("value")).alias("value")
    return clean_feed(decoded.withColumn("value", kept_value), spec,
                      keep=(*META, "value", "_status"))


def stage_clean_table(raw: DataFrame, feed: str, path: str) -> None:
    """Parses and cleans one topic in a single pass, writing rows by status to a new folder."""
    write_partitioned(staged_clean_rows(raw, feed), path, "_status")


def read_clean_table(spark: SparkSession, path: str, feed: str,
                     keep: Sequence[str] = ()) -> DataFrame:
    """The clean rows of a staged feed (set-aside non-records excluded)."""
    df = read_partitioned(spark, path)
    return (df.where(F.col("_status").isin(*CLEAN_STATUSES))
              .select(*keep, *FEEDS[feed].clean_columns))


def read_set_aside(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Records set aside during staging, with the reason."""
    df = read_partitioned(spark, path)
    return (df.where(F.col("_status") != "ok")
              .select(F.lit(feed).alias("feed"), *META, "value",
                      F.col("_status").alias("reason")))


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _all(tasks: dict[str, Callable[[], object]], parallel: int) -> dict[str, object]:
    """Runs independent Spark actions from up to ``parallel`` driver threads."""
    if parallel <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def run_batch(spark: SparkSession, topics: dict[str, str | DataFrame], out: str,
              partitions: Sequence[int] | None = None, parallel: int = 4) -> dict[str, DataFrame]:
    """Runs the whole batch job and returns every report as a stored table.

    ``topics`` maps each feed to its topic table, given as a path or as rows in
    the topic layout (for example :func:`~feedyard.sources.topics.landed_topic_rows`);
    ``out`` is a new folder that receives ``clean/``, ``pairs/`` and
    ``reports/``.  ``parallel`` bounds the Spark jobs in flight.
    """
    def stage(feed: str, source: str | DataFrame) -> Callable[[], DataFrame]:
        def run() -> DataFrame:
            rows = spark.read.parquet(source) if isinstance(source, str) else source
            raw = select_partitions(rows, partitions)
            stage_clean_table(raw, feed, f"{out}/clean/{feed}")
            return read_clean_table(spark, f"{out}/clean/{feed}", feed)
        return run

    clean = _all({feed: stage(feed, path) for feed, path in topics.items()}, parallel)
    pairs = _all({
        "geo": lambda: _store(posts_geo_pairs(clean["pin"], clean["geo"]), f"{out}/pairs/posts_geo"),
        "user": lambda: _store(posts_user_pairs(clean["pin"], clean["user"]),
                               f"{out}/pairs/posts_user"),
    }, parallel)
    reports = reports_from_pairs(pairs["geo"], pairs["user"], clean["user"])
    stored = _all({name: (lambda name=name, df=df: _store(df, f"{out}/reports/{name}"))
                   for name, df in reports.items()}, parallel)
    return {name: stored[name] for name in reports}


def report_row_counts(reports: dict[str, DataFrame]) -> DataFrame:
    """``(report, row_count)`` for stored reports, computed in one Spark job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("report"), "row_count")
             for name, df in reports.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
