"""Physical plans: no Python evaluation, no Cartesian products, pushdown and top-k."""

import pytest
from compare import data_dir

from feedyard.feeds import FEEDS
from feedyard.plans import jobs
from feedyard.sources.topics import read_topic

REPORTS = [
    "category_counts_by_country", "category_maxima_by_country", "top_category_by_country",
    "category_counts_by_year", "top_category_by_year", "poster_followers_by_country",
    "top_poster_by_country", "top_poster_overall", "top_k_posters_by_followers",
    "category_counts_by_age_group", "top_category_by_age_group", "median_followers_by_age_group",
    "users_joined_by_year", "median_followers_by_join_year",
    "median_followers_by_age_group_and_join_year", "follower_count_parse_audit",
    "feed_join_gaps", "join_fanout_per_key", "repeated_keys_profile", "source_topic_coverage",
    "delivery_lateness_profile", "stream_topic_reconciliation",
    "clean_pin", "clean_geo", "clean_user",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_top_poster_is_a_distributed_top_k(spark):
    text = plan(jobs.top_poster_overall(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_winners_are_cut_before_the_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(jobs.top_poster_by_country(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text


def test_partition_choice_reaches_the_scan(spark):
    df = read_topic(spark, f"{data_dir('sf0.001')}/pin_topic.parquet", FEEDS["pin"], partitions=[0])
    text = plan(df)
    pushed = text.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "EqualTo(topic_partition,0)" in pushed or "In(topic_partition" in pushed
    assert len({int(r.topic_partition) for r in df.collect()}) == 1


def test_reports_read_only_the_columns_they_need(spark):
    text = plan(jobs.category_counts_by_country(spark, data_dir("sf0.001")))
    scans = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scans and all("landed_at" not in s and "record_offset" not in s for s in scans)
