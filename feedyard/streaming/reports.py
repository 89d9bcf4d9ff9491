"""Streaming reports kept current as records arrive.

``category counts by country`` pairs post and location records that share a
key in whichever order they arrive.  Instead of a stream-stream join (whose
state keeps every row and whose output grows with m*n for repeated keys) a
keyed state holds, per ``ind``, the count of each category and each country
seen so far.  A batch with new rows for a key emits only the change of that
key's pair counts; the report is the sum of all changes.  State size grows
with distinct (key, value) pairs, not with deliveries.

``users joined by year`` is a streaming aggregation in update mode.

Both write each micro-batch's output to a new ``batch_id=<n>/attempt=<id>``
folder and never remove anything.  A batch replayed after a failure writes a
second attempt with the same rows; readers count one attempt per batch (the
fullest, so a half-written attempt is never preferred).  The checkpoint holds
the state and the progress.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedyard.functions.columns import utc_year
from feedyard.streaming.clean_tables import clean_feed_stream

PAIR_OUTPUT = "country string, category string, category_count long"
PAIR_STATE = ("pin_values array<string>, pin_counts array<long>, "
              "geo_values array<string>, geo_counts array<long>")


def category_count_changes(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Streaming changes ``(country, category, category_count)`` of the pair counts.

    Rows are first counted per (key, side, value) within each Arrow batch, a
    stateless step before the shuffle, so a hot key reaches its state task as
    counts rather than rows.  The functions are defined here so that they
    travel to the Python workers by value, with no need for this package on
    the executors.
    """

    def pair_count_changes(key: tuple, batches: Iterator[pd.DataFrame],
                           state: GroupState) -> Iterator[pd.DataFrame]:
        """Updates one key's value counts and emits the change of its pair counts."""
        if state.exists:
            pv, pc, gv, gc = state.get
            old_p, old_g = Counter(dict(zip(pv, pc))), Counter(dict(zip(gv, gc)))
        else:
            old_p, old_g = Counter(), Counter()
        new_p, new_g = Counter(), Counter()
        for pdf in batches:
            for side, value, n in zip(pdf["side"].tolist(), pdf["value"].tolist(),
                                      pdf["n"].tolist()):
                (new_p if side == "pin" else new_g)[value] += int(n)
        rows = []
        for cat in set(old_p) | set(new_p):
            for country in set(old_g) | set(new_g):
                added = (new_p[cat] * old_g[country] + old_p[cat] * new_g[country]
                         + new_p[cat] * new_g[country])
                if added:
                    rows.append((country, cat, added if cat is not None else 0))
        old_p.update(new_p)
        old_g.update(new_g)
        state.update((list(old_p.keys()), [int(v) for v in old_p.values()],
                      list(old_g.keys()), [int(v) for v in old_g.values()]))
        yield pd.DataFrame(rows, columns=["country", "category", "category_count"])

    def count_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Folds repeated (key, side, value) rows of each Arrow batch before the shuffle."""
        for pdf in batches:
            counted = pdf.groupby(["ind", "side", "value"], dropna=False).size()
            yield counted.reset_index(name="n").astype({"n": "int64"})

    sides = (pin.where(F.col("ind").isNotNull())
                .select("ind", F.lit("pin").alias("side"), F.col("category").alias("value"))
                .unionByName(geo.where(F.col("ind").isNotNull())
                                .select("ind", F.lit("geo").alias("side"),
                                        F.col("country").alias("value"))))
    counted = sides.mapInPandas(count_rows, "ind long, side string, value string, n long")
    return counted.groupBy("ind").applyInPandasWithState(
        pair_count_changes, PAIR_OUTPUT, PAIR_STATE, "append", GroupStateTimeout.NoTimeout)


def start_batches(stream: DataFrame, checkpoint: str, output_mode: str, write_batch,
                  interval: str | None = None) -> StreamingQuery:
    """Calls ``write_batch`` for each micro-batch.

    Without ``interval`` this handles what has arrived and returns when done.  With one, such as
    ``"1 minute"``, it returns a query that runs on at that interval until it is stopped.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if interval:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def write_batches(stream: DataFrame, out: str, checkpoint: str, output_mode: str, prepare,
                  interval: str | None = None) -> StreamingQuery:
    """Writes each micro-batch, as ``prepare`` returns it, to a folder of its own."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        prepare(batch).write.parquet(f"{out}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    return start_batches(stream, checkpoint, output_mode, write_batch, interval)


def run_category_counts_by_country(spark: SparkSession, pin_source: str, geo_source: str,
                                   out: str, checkpoint: str,
                                   source_format: str = "parquet") -> StreamingQuery:
    """Processes the available post and location records into count changes."""
    changes = category_count_changes(clean_feed_stream(spark, pin_source, "pin", source_format),
                                     clean_feed_stream(spark, geo_source, "geo", source_format))

    def fold(batch: DataFrame) -> DataFrame:
        return batch.groupBy("country", "category").agg(
            F.sum("category_count").alias("category_count"))

    return write_batches(changes, out, checkpoint, "append", fold)


def one_attempt_per_batch(written: DataFrame) -> DataFrame:
    """Rows of a single attempt per batch: the one with most rows, then the first id."""
    sizes = written.groupBy("batch_id", "attempt").agg(F.count(F.lit(1)).alias("_rows"))
    best = Window.partitionBy("batch_id").orderBy(F.col("_rows").desc(), F.col("attempt").asc())
    chosen = (sizes.withColumn("_pick", F.row_number().over(best))
                   .where(F.col("_pick") == 1).select("batch_id", "attempt"))
    return written.join(chosen, ["batch_id", "attempt"], "left_semi")


def current_category_counts(spark: SparkSession, out: str) -> DataFrame:
    """The report as of the last processed batch."""
    return (one_attempt_per_batch(spark.read.parquet(out)).groupBy("country", "category")
                 .agg(F.sum("category_count").cast("bigint").alias("category_count"))
                 .orderBy(F.col("country").asc_nulls_first(), F.col("category").asc_nulls_first()))


def run_users_joined_by_year(spark: SparkSession, user_source: str, out: str, checkpoint: str,
                             source_format: str = "parquet") -> StreamingQuery:
    """Processes the available user records; each batch writes the years it changed."""
    users = clean_feed_stream(spark, user_source, "user", source_format)
    counts = (users.select(utc_year(F.col("date_joined")).alias("year_joined"), "ind")
                   .groupBy("year_joined").agg(F.count("ind").alias("number_users_joined")))
    return write_batches(counts, out, checkpoint, "update", lambda b: b)


def current_users_joined_by_year(spark: SparkSession, out: str) -> DataFrame:
    """The latest count of each join year across the written batches."""
    return (spark.read.parquet(out).groupBy("year_joined")
                 .agg(F.max_by("number_users_joined", "batch_id").alias("number_users_joined"))
                 .orderBy(F.col("year_joined").asc_nulls_first()))
