"""The answers to the report questions, kept current while posts, locations and users arrive.

Posts meet their locations and users in whichever order they arrive: a state for each key counts the
different records seen so far, and new ones add joined rows.  The questions need only a few totals of
those rows, whose size depends on the number of countries, years and categories and of different follower
counts, not on the number of posts.  Each batch writes new totals and answers beside the old ones, then one small file that
makes them current, so readers always see whole answers and a repeated batch changes nothing.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.utils import AnalysisException

from feedyard.functions.columns import age_group, utc_year
from feedyard.operators.quantiles import weighted_lower_median
from feedyard.operators.ranking import top_per_group
from feedyard.streaming.clean_tables import clean_feed_stream
from feedyard.streaming.reports import start_batches

ANSWER_COLUMNS = {"question": "int", "country": "string", "year": "int", "age_group": "string", "category": "string",
                  "poster_name": "string", "value": "bigint"}
#: What the questions group joined rows by.
GROUPS = ("country", "year", "age_group")
#: What joined rows are counted by; ``total`` says which questions a row of the totals serves.
TOTAL_COLUMNS = ("total", "country", "year", "age_group", "category", "poster_name", "follower_count")
POST = "category string, poster_name string, follower_count long"
OTHER = "country string, year int, age_group string"


def joined_row_changes(records: DataFrame) -> DataFrame:
    """How many joined rows new records add: ``(side, post, other, pairs)``.

    ``records`` is a stream of ``ind, side, value``, where the side is post, place or user and the value is
    what the reports need of the record.  Equal records are counted before they are sent to their key's
    state.  The functions are defined here so that they travel to the Python workers by value.
    """

    def count_equal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.groupby(["ind", "side", "value"]).size().reset_index(name="n").astype({"n": "int64"})

    def add_pairs(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        old = Counter()
        if state.exists:
            sides, values, counts = state.get
            old.update(dict(zip(zip(sides, values), counts)))
        now = Counter(old)
        for rows in batches:
            for side, value, n in zip(rows["side"], rows["value"], rows["n"]):
                now[side, value] += int(n)
        posts = [record for record in now if record[0] == "post"]
        others = [record for record in now if record[0] != "post"]
        pairs = [(other[0], post[1], other[1], now[post] * now[other] - old[post] * old[other])
                 for post in posts for other in others]
        added = [row for row in pairs if row[3]]
        state.update(([side for side, _ in now], [value for _, value in now], list(now.values())))
        if added:
            yield pd.DataFrame(added, columns=["side", "post", "other", "pairs"])

    counted = records.mapInPandas(count_equal, "ind long, side string, value string, n long")
    return counted.groupBy("ind").applyInPandasWithState(
        add_pairs, "side string, post string, other string, pairs long",
        "sides array<string>, vals array<string>, counts array<long>", "append", GroupStateTimeout.NoTimeout)


def _record(df: DataFrame, side: str, *values: Column) -> DataFrame:
    return df.where(F.col("ind").isNotNull()).select("ind", F.lit(side).alias("side"), F.to_json(F.struct(*values)).alias("value"))


def report_changes(pin: DataFrame, geo: DataFrame, user: DataFrame) -> DataFrame:
    """Changes of the joined rows and, with side ``joined``, the sign-ups, from three clean streams."""
    joined = utc_year(F.col("date_joined")).alias("year")
    records = [_record(pin, "post", F.col("category"), F.col("poster_name"), F.col("follower_count")),
               _record(geo, "place", F.col("country"), utc_year(F.col("timestamp")).alias("year")),
               _record(user, "user", age_group(F.col("age")).alias("age_group"), joined)]
    sign_ups = user.select(F.lit("joined").alias("side"), F.lit("{}").alias("post"), F.to_json(F.struct(joined)).alias("other"),
                           F.col("ind").isNotNull().cast("bigint").alias("pairs"))
    return joined_row_changes(reduce(DataFrame.unionByName, records)).unionByName(sign_ups)


def _as_totals(changes: DataFrame) -> DataFrame:
    """The totals that each change adds to, a row for each."""
    parsed = changes.select("side", "pairs", F.from_json("post", POST).alias("p"), F.from_json("other", OTHER).alias("o")) \
                    .select("side", "pairs", "p.*", "o.*")

    def rows(side: str, total: str, *columns: str) -> DataFrame:
        kept = [F.col(c) if c in columns else F.lit(None).cast(parsed.schema[c].dataType).alias(c) for c in TOTAL_COLUMNS[1:]]
        return parsed.where(F.col("side") == side).select(F.lit(total).alias("total"), *kept, "pairs")

    return reduce(DataFrame.unionByName, [
        rows("place", "places", "country", "year", "category"), rows("place", "posters", "country", "poster_name", "follower_count"),
        rows("user", "ages", "age_group", "category"), rows("user", "followers", "age_group", "year", "follower_count"),
        rows("joined", "joined", "year")])


def _summed(totals: DataFrame) -> DataFrame:
    """Equal rows added up.  Of the posters only those with most followers in a country can ever lead there."""
    summed = totals.groupBy(*TOTAL_COLUMNS).agg(F.sum("pairs").alias("pairs"))
    posters = F.col("total") == "posters"
    return summed.where(~posters).unionByName(
        top_per_group(summed.where(posters), ["country"], "follower_count").select(*summed.columns))


def _asked(rows: DataFrame, questions: Mapping[int, Sequence[str]]) -> DataFrame:
    """Each row once for every question, grouped by that question's columns alone."""
    groups = [F.struct(F.lit(number).alias("question"), *[
        (F.col(c) if c in columns else F.lit(None)).cast(ANSWER_COLUMNS[c]).alias(c) for c in GROUPS])
        for number, columns in questions.items()]
    return rows.select(F.explode(F.array(*groups)).alias("asked"), "category", "follower_count", "pairs") \
               .select("asked.*", "category", "follower_count", "pairs")


def answers(totals: DataFrame) -> DataFrame:
    """The rows of all eight reports, from the totals."""
    def of(total: str) -> DataFrame:
        return totals.where(F.col("total") == total)

    posts = F.when(F.col("category").isNotNull(), F.col("pairs")).otherwise(0)
    categories = (_asked(of("places"), {1: ["country"], 2: ["year"]}).unionByName(_asked(of("ages"), {4: ["age_group"]}))
                  .groupBy("question", *GROUPS, "category").agg(F.sum(posts).alias("value")))
    followers = _asked(of("followers"), {5: ["age_group"], 7: ["year"], 8: ["age_group", "year"]})
    found = [
        top_per_group(categories, ["question", *GROUPS], "value"),
        of("posters").select(F.lit(3).alias("question"), "country", "poster_name", F.col("follower_count").alias("value")),
        weighted_lower_median(followers, ["question", *GROUPS], "follower_count", "pairs", "value"),
        of("joined").select(F.lit(6).alias("question"), "year", F.col("pairs").alias("value")),
    ]
    return reduce(DataFrame.unionByName, [
        rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in ANSWER_COLUMNS.items()])
        for rows in found])


def _newest(spark: SparkSession, out: str, before: int | None = None) -> str | None:
    """The folder of the last finished batch, or of the last one before a given batch."""
    try:
        finished = spark.read.schema("batch long, folder string").parquet(f"{out}/finished")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before is not None:
        finished = finished.where(F.col("batch") < before)
    return finished.agg(F.max(F.struct("batch", "folder"))["folder"]).first()[0]


def run_reports(spark: SparkSession, sources: Mapping[str, str], out: str, checkpoint: str, source_format: str = "parquet",
                options: dict[str, str] | None = None, interval: str | None = None) -> StreamingQuery:
    """Keeps the answers under ``out`` current from the three streams (feed name -> where it is read).

    Without ``interval`` this handles what has arrived and stops.  With one, such as ``"1 minute"``, it runs
    on until stopped.  Started again with the same folders, it goes on where it stopped.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out}/batches/{batch_id}-{uuid.uuid4().hex}"
        batch.write.parquet(f"{folder}/changes")
        session = batch.sparkSession
        totals = _as_totals(session.read.parquet(f"{folder}/changes"))
        last = _newest(session, out, before=batch_id)
        if last:
            totals = totals.unionByName(session.read.parquet(f"{last}/totals"))
        _summed(totals).write.parquet(f"{folder}/totals")
        answers(session.read.parquet(f"{folder}/totals")).write.parquet(f"{folder}/answers")
        session.createDataFrame([(batch_id, folder)], "batch long, folder string").coalesce(1) \
            .write.mode("append").parquet(f"{out}/finished")

    streams = [clean_feed_stream(spark, sources[feed], feed, source_format, options) for feed in ("pin", "geo", "user")]
    return start_batches(report_changes(*streams), checkpoint, "append", write_batch, interval)


def current_answers(spark: SparkSession, out: str) -> DataFrame:
    """The answers as of the last finished batch; no rows before the first."""
    folder = _newest(spark, out)
    if folder is None:
        return spark.createDataFrame([], ", ".join(f"{c} {kind}" for c, kind in ANSWER_COLUMNS.items()))
    return spark.read.parquet(f"{folder}/answers")
