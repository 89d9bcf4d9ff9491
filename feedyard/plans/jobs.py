"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds one Parquet table per name (``pin_source``, ``pin_topic``,
``pin_stream`` and the same for ``geo`` and ``user``).  Jobs that write tables
put them in a fresh folder under ``spark.checkpoint.dir`` (see
:mod:`feedyard.session`) unless an output folder is given, and return what
they wrote, read back.  A given output folder must not exist yet: jobs never
replace data they did not write in the same run.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from feedyard.feeds import FEEDS, SOURCE_TABLES, STREAM_TABLES, TOPIC_TABLES, USER
from feedyard.functions.wire import format_temporals
from feedyard.operators import quality
from feedyard.operators.cleaning import clean_feed
from feedyard.operators.current import DELIVERY_ORDER, all_deliveries, join_current
from feedyard.operators.joins import PIN_COLUMNS
from feedyard.operators.joins import posts_enriched as join_all_feeds
from feedyard.operators.joins import posts_with_geo as join_geo
from feedyard.operators.joins import posts_with_users as join_users
from feedyard.operators.merge import dedupe_deliveries, latest_per_key, upsert_latest
from feedyard.operators.nearest import fill_countries
from feedyard.operators.profiles import poster_profiles as profile_posters
from feedyard.operators.ranking import slice_by_key
from feedyard.operators.tags import related_tags as similar_tags
from feedyard.plans import batch, ingest
from feedyard.plans import reports as R
from feedyard.session import new_run_dir
from feedyard.sources.delimited import read_delimited, write_delimited
from feedyard.sources.jdbc import read_source_table
from feedyard.sources.ranges import balanced_ranges, range_predicates
from feedyard.sources.streams import read_stream_table, stream_records
from feedyard.sources.tables import load_table, read_partitioned, stream_glob, table_path, write_partitioned
from feedyard.sources.topics import (
    META, land_topic, landed_topic_rows, read_topic, select_partitions, stage_topic, staged_records,
)
from feedyard.streaming import answers, health, incremental
from feedyard.streaming import reports as live
from feedyard.streaming.clean_tables import run_clean_stream


# Inputs ----------------------------------------------------------------------

def topic_records(spark: SparkSession, tables: str, feed: str, partitions=None,
                  fields=None) -> DataFrame:
    """A feed's landed records as text fields (only ``fields`` parsed, if given)."""
    return read_topic(spark, table_path(tables, TOPIC_TABLES[feed]), FEEDS[feed], partitions,
                      fields)


def clean_rows(spark: SparkSession, tables: str, feed: str, keep=(), columns=None) -> DataFrame:
    """The clean rows of a feed's landed topic, all partitions, repeats kept.

    With ``columns`` only those clean columns are returned, and only the wire
    fields they are made from are parsed.
    """
    if not columns:
        return clean_feed(topic_records(spark, tables, feed), feed, keep)
    fields = FEEDS[feed].fields_for(columns)
    clean = clean_feed(topic_records(spark, tables, feed, fields=fields), feed, keep)
    return clean.select(*keep, *columns)


def _clean3(spark: SparkSession, tables: str, pin=None, geo=None, user=None):
    """Clean posts, locations and users, each limited to the given columns."""
    return (clean_rows(spark, tables, "pin", columns=pin),
            clean_rows(spark, tables, "geo", columns=geo),
            clean_rows(spark, tables, "user", columns=user))


def _sources(spark: SparkSession, tables: str, jdbc_url: str | None = None,
             jdbc_properties: dict[str, str] | None = None,
             jdbc_partitions: int = 64) -> dict[str, DataFrame]:
    """The three source tables: Parquet tables in ``tables``, or database tables.

    With ``jdbc_url`` each source is read by ``jdbc_partitions`` parallel range
    queries on its key instead (tables named as in ``tables``' file names).
    """
    if jdbc_url:
        return {f: read_source_table(spark, jdbc_url, SOURCE_TABLES[f], FEEDS[f],
                                     partitions=jdbc_partitions, properties=jdbc_properties)
                for f in FEEDS}
    return {f: load_table(spark, tables, SOURCE_TABLES[f]) for f in FEEDS}


def _write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to the new folder ``path`` and reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Reading and cleaning -------------------------------------------------------

def _read_topic_job(spark: SparkSession, tables: str, feed: str, partitions,
                    out: str | None) -> DataFrame:
    path = out or new_run_dir(spark, f"read_{feed}_topic")
    raw = select_partitions(load_table(spark, tables, TOPIC_TABLES[feed]), partitions)
    stage_topic(raw, FEEDS[feed], path)
    return staged_records(spark, path, FEEDS[feed])


def read_pin_topic(spark: SparkSession, tables: str, partitions=None,
                   out: str | None = None) -> DataFrame:
    """Landed post records as text fields; rows that are not records are set aside.

    The set-aside rows, with partition, offset and value, stay in the
    ``_status=not_object`` folder of the staged table.
    """
    return _read_topic_job(spark, tables, "pin", partitions, out)


def read_geo_topic(spark: SparkSession, tables: str, partitions=None,
                   out: str | None = None) -> DataFrame:
    """Landed location records as text fields; rows that are not records are set aside."""
    return _read_topic_job(spark, tables, "geo", partitions, out)


def read_user_topic(spark: SparkSession, tables: str, partitions=None,
                    out: str | None = None) -> DataFrame:
    """Landed user records as text fields; rows that are not records are set aside."""
    return _read_topic_job(spark, tables, "user", partitions, out)


def clean_pin(spark: SparkSession, tables: str) -> DataFrame:
    """The typed post table."""
    return clean_rows(spark, tables, "pin")


def clean_geo(spark: SparkSession, tables: str) -> DataFrame:
    """The typed location table."""
    return clean_rows(spark, tables, "geo")


def clean_user(spark: SparkSession, tables: str) -> DataFrame:
    """The typed user table."""
    return clean_rows(spark, tables, "user")


def filter_posts_by_category(spark: SparkSession, tables: str, category: str = "travel") -> DataFrame:
    """Clean posts whose category equals ``category`` exactly."""
    return clean_rows(spark, tables, "pin").where(F.col("category") == F.lit(category))


# Joined tables ---------------------------------------------------------------

def posts_with_geo(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Writes posts joined to their locations as a Parquet table."""
    pin, geo, _ = _clean3(spark, tables)
    return _write_parquet(join_geo(pin, geo), out or new_run_dir(spark, "posts_with_geo"))


def posts_with_users(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Writes posts joined to their users as a Parquet table."""
    pin, _, user = _clean3(spark, tables)
    return _write_parquet(join_users(pin, user), out or new_run_dir(spark, "posts_with_users"))


def posts_enriched(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Writes the wide post-location-user table as a Parquet table."""
    pin, geo, user = _clean3(spark, tables)
    return _write_parquet(join_all_feeds(pin, geo, user, new_run_dir(spark, "posts_enriched_feeds")),
                          out or new_run_dir(spark, "posts_enriched"))


# Reports ---------------------------------------------------------------------

def category_counts_by_country(spark: SparkSession, tables: str) -> DataFrame:
    pin, geo, _ = _clean3(spark, tables, pin=["ind", "category"],
                          geo=["ind", "country"])
    return R.category_counts_by_country(pin, geo)


def category_maxima_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return R.category_maxima_by_country(category_counts_by_country(spark, tables))


def top_category_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return R.top_category_by_country(category_counts_by_country(spark, tables))


def category_counts_by_year(spark: SparkSession, tables: str) -> DataFrame:
    pin, geo, _ = _clean3(spark, tables, pin=["ind", "category"],
                          geo=["ind", "timestamp"])
    return R.category_counts_by_year(pin, geo)


def top_category_by_year(spark: SparkSession, tables: str) -> DataFrame:
    return R.top_category_by_year(category_counts_by_year(spark, tables))


def poster_followers_by_country(spark: SparkSession, tables: str) -> DataFrame:
    pin, geo, _ = _clean3(spark, tables, pin=["ind", "poster_name", "follower_count"],
                          geo=["ind", "country"])
    return R.poster_followers_by_country(pin, geo)


def top_poster_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return R.top_poster_by_country(poster_followers_by_country(spark, tables))


def top_poster_overall(spark: SparkSession, tables: str) -> DataFrame:
    return R.top_poster_overall(poster_followers_by_country(spark, tables))


def top_k_posters_by_followers(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    return R.top_k_posters_by_followers(poster_followers_by_country(spark, tables), k)


def category_counts_by_age_group(spark: SparkSession, tables: str) -> DataFrame:
    pin, _, user = _clean3(spark, tables, pin=["ind", "category"], user=["ind", "age"])
    return R.category_counts_by_age_group(pin, user)


def top_category_by_age_group(spark: SparkSession, tables: str) -> DataFrame:
    return R.top_category_by_age_group(category_counts_by_age_group(spark, tables))


def median_followers_by_age_group(spark: SparkSession, tables: str) -> DataFrame:
    pin, _, user = _clean3(spark, tables, pin=["ind", "follower_count"],
                           user=["ind", "age", "date_joined"])
    return R.median_followers_by_age_group(pin, user)


def median_followers_by_join_year(spark: SparkSession, tables: str) -> DataFrame:
    pin, _, user = _clean3(spark, tables, pin=["ind", "follower_count"],
                           user=["ind", "age", "date_joined"])
    return R.median_followers_by_join_year(pin, user)


def median_followers_by_age_group_and_join_year(spark: SparkSession, tables: str) -> DataFrame:
    pin, _, user = _clean3(spark, tables, pin=["ind", "follower_count"],
                           user=["ind", "age", "date_joined"])
    return R.median_followers_by_age_group_and_join_year(pin, user)


def median_followers_by_age_group_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Exact lower median per age group (the same computation, stated exactly)."""
    return median_followers_by_age_group(spark, tables)


def median_followers_by_join_year_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Exact lower median per join year."""
    return median_followers_by_join_year(spark, tables)


def median_followers_by_age_group_and_join_year_exact(spark: SparkSession,
                                                      tables: str) -> DataFrame:
    """Exact lower median per age group and join year."""
    return median_followers_by_age_group_and_join_year(spark, tables)


def users_joined_by_year(spark: SparkSession, tables: str) -> DataFrame:
    users = clean_rows(spark, tables, "user", columns=["ind", "date_joined"])
    return R.users_joined_by_year(users)


# Data quality ----------------------------------------------------------------

def follower_count_parse_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct raw follower-count text with its parsed value and record count."""
    return quality.follower_count_audit(topic_records(spark, tables, "pin"))


def timestamp_parse_audit(spark: SparkSession, tables: str) -> DataFrame:
    """How many landed times are present and parse, per feed time field."""
    return quality.timestamp_audit(topic_records(spark, tables, "geo"), "geo", "timestamp") \
        .unionByName(quality.timestamp_audit(topic_records(spark, tables, "user"), "user",
                                             "date_joined"))


def feed_join_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Post keys without a location or user record."""
    return quality.join_gaps(*_clean3(spark, tables, ["ind"], ["ind"], ["ind"]))


def join_fanout_per_key(spark: SparkSession, tables: str) -> DataFrame:
    """Rows each repeated key adds to the post-location and post-user joins."""
    return quality.join_fanout(*_clean3(spark, tables, ["ind"], ["ind"], ["ind"]))


def repeated_keys_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Keys sent or delivered more than once, per feed."""
    keep = ("topic_partition", "record_offset")
    return quality.repeated_keys({f: clean_rows(spark, tables, f, keep, columns=["ind"])
                                  for f in FEEDS})


def source_topic_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed, how much of the source landed and which landed keys are unknown."""
    return quality.source_coverage(_sources(spark, tables),
                                   {f: clean_rows(spark, tables, f, columns=["ind"])
                                    for f in FEEDS})


def delivery_lateness_profile(spark: SparkSession, tables: str, block: int = 65536) -> DataFrame:
    """Per feed and topic partition, deliveries landed before lower offsets, and by how much.

    Shows how far landing times run out of offset order, which sets the
    watermark and late-data rule of streaming jobs over the topics.
    """
    return quality.delivery_lateness(
        {f: load_table(spark, tables, TOPIC_TABLES[f]) for f in FEEDS}, block)


def stream_topic_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed, keys delivered by the topic, by the stream, by both and by only one.

    Shows how far the two transports disagree about which posts they carried.
    """
    topic = {f: clean_rows(spark, tables, f, columns=["ind"]) for f in FEEDS}
    stream = {f: clean_feed(stream_records(read_stream_table(
        spark, table_path(tables, STREAM_TABLES[f])), FEEDS[f]), f).select("ind") for f in FEEDS}
    return quality.transport_reconciliation(topic, stream)


def quarantine_malformed_records(spark: SparkSession, tables: str,
                                 out: str | None = None) -> DataFrame:
    """Writes unreadable or keyless topic records to one quarantine folder per feed."""
    rejects = reduce(DataFrame.unionByName, [
        quality.topic_rejects(load_table(spark, tables, TOPIC_TABLES[f]), FEEDS[f])
        for f in FEEDS])
    path = out or new_run_dir(spark, "quarantine_malformed_records")
    write_partitioned(rejects, path, "feed")
    return read_partitioned(spark, path).select("feed", *META, "value", "reason")


def quarantine_malformed_envelopes(spark: SparkSession, tables: str) -> DataFrame:
    """Stream records whose envelope does not decode into a record of their feed."""
    raw = reduce(DataFrame.unionByName, [
        read_stream_table(spark, table_path(tables, STREAM_TABLES[f])) for f in FEEDS])
    return quality.envelope_rejects(raw)


# Delivery handling -----------------------------------------------------------

def dedupe_topic_deliveries(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Writes the post topic with one row per partition and offset."""
    raw = load_table(spark, tables, TOPIC_TABLES["pin"])
    path = out or new_run_dir(spark, "dedupe_topic_deliveries")
    write_partitioned(dedupe_deliveries(raw), path, "topic_partition")
    return read_partitioned(spark, path).select(*META, "value")


def upsert_latest_posts(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Merges the cleaned post deliveries into a post table keyed by ``ind``."""
    rows = clean_rows(spark, tables, "pin", keep=META)
    merged = upsert_latest(spark, table or new_run_dir(spark, "upsert_latest_posts"), rows, "ind",
                           ["landed_at", "topic_partition", "record_offset"])
    return merged.select(*PIN_COLUMNS, "landed_at")


def _feed_deliveries(spark: SparkSession, tables: str, feed: str) -> DataFrame:
    streamed = read_stream_table(spark, table_path(tables, STREAM_TABLES[feed]))
    return all_deliveries(topic_records(spark, tables, feed), streamed, feed)


def current_posts(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """One current row per post, with its location and user, from all topic and stream deliveries.

    ``table`` is a folder that holds one table per feed, keyed by ``ind``.  New deliveries are merged into
    these, in any order, and reports that read them count each post once.
    """
    path = table or new_run_dir(spark, "current_posts")
    return join_current({
        feed: upsert_latest(spark, f"{path}/{feed}", _feed_deliveries(spark, tables, feed), "ind", DELIVERY_ORDER)
        for feed in FEEDS})


def related_tags(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """For each tag of the current posts, the ``k`` tags most similar to it by the posts they share."""
    deliveries = _feed_deliveries(spark, tables, "pin").select("ind", "tag_list", *DELIVERY_ORDER)
    path = new_run_dir(spark, "related_tags")
    return similar_tags(_write_parquet(latest_per_key(deliveries, "ind", DELIVERY_ORDER).select("tag_list"), path), k)


def poster_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Each account's posts, followers, countries, leading categories and active period, each post counted once."""
    posts = latest_per_key(_feed_deliveries(spark, tables, "pin").select(
        "ind", "poster_name", "follower_count", "category", *DELIVERY_ORDER), "ind", DELIVERY_ORDER)
    places = latest_per_key(_feed_deliveries(spark, tables, "geo").select(
        "ind", "country", F.col("timestamp").alias("post_time"), *DELIVERY_ORDER), "ind", DELIVERY_ORDER)
    return profile_posters(posts.drop(*DELIVERY_ORDER).join(places.drop(*DELIVERY_ORDER), "ind", "left"))


def fill_missing_countries(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Gives located posts without a country that of the nearest located post, and returns what was filled in.

    The whole location table, with these countries and all other rows as they were, is written to ``<out>/table``.
    Its column ``is_filled`` marks the rows whose country was sought.
    """
    root = out or new_run_dir(spark, "fill_missing_countries")
    geo = load_table(spark, tables, SOURCE_TABLES["geo"])
    filled = _write_parquet(fill_countries(spark, geo, f"{root}/search"), f"{root}/table")
    return filled.where("is_filled").select("ind", "country", "neighbour_ind", "distance_m")


def balanced_source_read(spark: SparkSession, tables: str, n: int = 8) -> DataFrame:
    """Reads each source table in ``n`` key ranges of equal row counts; returns the keys and rows read in each."""
    reads = []
    for name, feed in FEEDS.items():
        rows = load_table(spark, tables, SOURCE_TABLES[name])
        for number, own in enumerate(range_predicates(f"`{feed.key}`", balanced_ranges(rows, feed.key, n)), 1):
            reads.append(rows.where(own).agg(F.min(feed.key).alias("first_key"), F.max(feed.key).alias("last_key"),
                                             F.count("*").alias("source_rows"))
                         .select(F.lit(name).alias("feed"), F.lit(number).alias("range_no"), "first_key", "last_key", "source_rows"))
    if not reads:
        return spark.createDataFrame([], "feed string, range_no int, first_key long, last_key long, source_rows long")
    return reduce(DataFrame.unionByName, reads)


def source_slice_by_offset(spark: SparkSession, tables: str, offset: int = 1000,
                           n: int = 100) -> DataFrame:
    """Source posts at positions ``offset .. offset+n-1`` in key order."""
    src = load_table(spark, tables, SOURCE_TABLES["pin"])
    out = slice_by_key(src, "index", offset, n)
    return out.select("position", *FEEDS["pin"].fields)


# Ingestion and export -------------------------------------------------------

def encode_batch_envelopes(spark: SparkSession, tables: str) -> DataFrame:
    """Every source row as the batch transport envelope."""
    return ingest.batch_envelopes(_sources(spark, tables))


def ingest_sources_to_topics(spark: SparkSession, tables: str, partitions: int = 6,
                             prefix: str = "feed", out: str | None = None,
                             jdbc_url: str | None = None,
                             jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Publishes every source row and lands it as JSON lines per topic partition."""
    root = out or new_run_dir(spark, "ingest_sources_to_topics")
    landed = ingest.ingest_to_topics(_sources(spark, tables, jdbc_url, jdbc_properties), root,
                                     prefix, partitions)
    return ingest.read_landed_records(spark, landed)


def resend_missing_records(spark: SparkSession, tables: str, partitions: int = 6, landed_root: str | None = None,
                           prefix: str = "feed") -> DataFrame:
    """Finds source rows whose record never reached its topic intact, and lands these records again.

    They become new JSON lines under ``<landed_root>/topics/<prefix>.<feed>/partition=<n>/``, beside any that
    lie there.  What lies there counts as arrived, so a second run with the same folder sends nothing.
    """
    root = landed_root or new_run_dir(spark, "resend_missing_records")
    topics = {f: load_table(spark, tables, TOPIC_TABLES[f]).select("value") for f in FEEDS}
    for feed in FEEDS:
        try:
            landed = landed_topic_rows(spark, root, ingest.topic_name(prefix, feed)).select("value")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            topics[feed] = topics[feed].unionByName(landed)
    found = _write_parquet(ingest.missing_records(_sources(spark, tables), topics, partitions),
                           new_run_dir(spark, "missing_records"))
    for feed in FEEDS:
        again = found.where(F.col("feed") == feed)
        if not again.isEmpty():
            land_topic(again, root, ingest.topic_name(prefix, feed), F.col("topic_partition"))
    return found


def ingest_sources_to_streams(spark: SparkSession, tables: str, prefix: str = "feed",
                              key_column: str | None = None, out: str | None = None,
                              jdbc_url: str | None = None,
                              jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Sends every source row as a stream envelope to its feed's stream, read back."""
    target = out or new_run_dir(spark, "ingest_sources_to_streams")
    ingest.ingest_to_streams(_sources(spark, tables, jdbc_url, jdbc_properties), target, prefix,
                             key_column, fmt="json")
    sent = spark.read.schema("key string, value string, destination string").json(target)
    feed = F.regexp_extract(F.col("destination"), r"-([a-z]+)$", 1)
    data = F.col("value")
    key = F.coalesce(F.get_json_object(data, "$.Data.ind"), F.get_json_object(data, "$.Data.index"))
    return sent.select(feed.alias("feed"), key.try_cast("bigint").alias("ind"),
                       F.col("destination").alias("stream_name"),
                       F.col("key").alias("partition_key"), data.alias("data"))


def publish_records_to_broker(spark: SparkSession, tables: str, target: str | None = None,
                              fmt: str = "json", prefix: str = "feed") -> DataFrame:
    """Publishes every source record to ``<prefix>.<feed>``; returns records per destination.

    ``fmt="kafka"`` with a bootstrap server list as ``target`` sends to a
    broker; a file format writes one folder per destination.
    """
    path = target or new_run_dir(spark, "publish_records_to_broker")
    ingest.publish_feed_records(_sources(spark, tables), path, prefix, fmt)
    if fmt == "kafka":  # a broker is not read back; its records are those that were sent
        return ingest.published_counts(_sources(spark, tables), prefix)
    sent = spark.read.format(fmt).schema("key string, value string, destination string").load(path)
    return sent.groupBy("destination").agg(F.count(F.lit(1)).alias("records"))


def read_delimited_export(spark: SparkSession, tables: str, sep: str = ",",
                          out: str | None = None) -> DataFrame:
    """Exports the source user table as delimited text and reads it back as text.

    Values keep separators, quotes, outer blanks and Unicode; delimited text
    has no separate mark for an empty string, so ``""`` comes back as NULL.
    """
    users = load_table(spark, tables, SOURCE_TABLES["user"])
    rendered = format_temporals(users.select(*USER.fields))
    path = out or new_run_dir(spark, "read_delimited_export")
    write_delimited(rendered, path, sep=sep)
    return read_delimited(spark, path, columns=list(USER.fields), sep=sep)


# Scheduled batch and streaming ----------------------------------------------

def batch_reports_run(spark: SparkSession, tables: str, out: str | None = None,
                      landed_root: str | None = None, prefix: str = "feed",
                      partitions=None) -> DataFrame:
    """Runs the scheduled batch job; returns each report's row count.

    Reads the topic tables in ``tables``, or with ``landed_root`` the JSON lines
    landed under ``<landed_root>/topics/<prefix>.<feed>/partition=<n>/``;
    ``partitions=[0]`` limits the run to those topic partitions.  Each run
    writes into a new ``run=<time>-<id>`` folder under ``out``, so scheduled
    reruns never replace earlier output.
    """
    if landed_root:
        topics = {f: landed_topic_rows(spark, landed_root, ingest.topic_name(prefix, f))
                  for f in FEEDS}
    else:
        topics = {f: table_path(tables, TOPIC_TABLES[f]) for f in FEEDS}
    root = out or new_run_dir(spark, "batch_reports_run")
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    stored = batch.run_batch(spark, topics, f"{root}/run={stamp}-{uuid.uuid4().hex[:8]}",
                             partitions=partitions)
    return batch.report_row_counts(stored)


def _stream_clean_table(spark: SparkSession, tables: str, feed: str, out: str | None) -> DataFrame:
    root = out or new_run_dir(spark, f"stream_clean_{feed}_table")
    source = stream_glob(table_path(tables, STREAM_TABLES[feed]))
    run_clean_stream(spark, source, feed, f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table").select(*FEEDS[feed].clean_columns)


def stream_clean_pin_table(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Streams post envelopes into the clean post table."""
    return _stream_clean_table(spark, tables, "pin", out)


def stream_clean_geo_table(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Streams location envelopes into the clean location table."""
    return _stream_clean_table(spark, tables, "geo", out)


def stream_clean_user_table(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Streams user envelopes into the clean user table."""
    return _stream_clean_table(spark, tables, "user", out)


def topic_incremental_clean_load(spark: SparkSession, tables: str,
                                 out: str | None = None) -> DataFrame:
    """Loads new topic records of all feeds into their clean tables; rows per table."""
    root = out or new_run_dir(spark, "topic_incremental_clean_load")
    parts = []
    for feed in FEEDS:
        table = f"{root}/clean/{feed}"
        incremental.load_topic_increment(spark, stream_glob(table_path(tables, TOPIC_TABLES[feed])),
                                         feed, table, f"{root}/checkpoint/{feed}")
        parts.append(incremental.read_loaded_table(spark, table)
                     .agg(F.count(F.lit(1)).alias("rows_written"))
                     .select(F.lit(feed).alias("feed"), "rows_written"))
    return reduce(DataFrame.unionByName, parts)


def stream_category_counts_by_country(spark: SparkSession, tables: str,
                                      out: str | None = None) -> DataFrame:
    """Live posts per country and category from the post and location streams."""
    root = out or new_run_dir(spark, "stream_category_counts_by_country")
    live.run_category_counts_by_country(
        spark, stream_glob(table_path(tables, STREAM_TABLES["pin"])),
        stream_glob(table_path(tables, STREAM_TABLES["geo"])), f"{root}/changes",
        f"{root}/checkpoint")
    return live.current_category_counts(spark, f"{root}/changes")


def stream_users_joined_by_year(spark: SparkSession, tables: str,
                                out: str | None = None) -> DataFrame:
    """Live user records per join year from the user stream."""
    root = out or new_run_dir(spark, "stream_users_joined_by_year")
    live.run_users_joined_by_year(spark, stream_glob(table_path(tables, STREAM_TABLES["user"])),
                                  f"{root}/updates", f"{root}/checkpoint")
    return live.current_users_joined_by_year(spark, f"{root}/updates")


def _stream_sources(tables: str) -> dict[str, str]:
    return {feed: stream_glob(table_path(tables, table)) for feed, table in STREAM_TABLES.items()}


def stream_feed_health_by_hour(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Live counts per feed and hour: rows read, different records, malformed ones, and the posts they cover."""
    root = out or new_run_dir(spark, "stream_feed_health_by_hour")
    health.run_feed_health(spark, _stream_sources(tables), f"{root}/changes", f"{root}/checkpoint")
    return health.current_feed_health(spark, f"{root}/changes")


def live_reports_run(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The answers to all eight report questions, kept current from the three streams."""
    root = out or new_run_dir(spark, "live_reports_run")
    answers.run_reports(spark, _stream_sources(tables), f"{root}/answers", f"{root}/checkpoint")
    return answers.current_answers(spark, f"{root}/answers")
