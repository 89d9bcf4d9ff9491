"""Jobs over tables without rows."""

import os

import pytest
from compare import data_dir

from feedyard.plans import jobs

JOBS = ["read_pin_topic", "read_geo_topic", "read_user_topic", "quarantine_malformed_records",
        "dedupe_topic_deliveries", "upsert_latest_posts", "current_posts", "resend_missing_records", "related_tags", "source_slice_by_offset",
        "poster_profiles", "fill_missing_countries", "balanced_source_read", "stream_feed_health_by_hour", "live_reports_run"]
#: These return a row for each report or feed, with the number of rows it has.
SUMMARIES = {"batch_reports_run": "row_count", "topic_incremental_clean_load": "rows_written"}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in os.listdir(data_dir("sf0.001")):
        if name.startswith(("pin_", "geo_", "user_")):
            table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}")
            spark.createDataFrame([], table.schema).coalesce(1).write.parquet(f"{folder}/{name}")
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_give_results(spark, empty_tables, name):
    assert getattr(jobs, name)(spark, empty_tables).count() == 0


@pytest.mark.parametrize("name", SUMMARIES)
def test_empty_tables_give_empty_reports(spark, empty_tables, name):
    counts = [r[SUMMARIES[name]] for r in getattr(jobs, name)(spark, empty_tables).collect()]
    assert counts and not any(counts)
