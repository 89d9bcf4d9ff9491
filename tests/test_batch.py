"""The scheduled batch run: same reports as the standalone queries, safe to rerun."""

from compare import data_dir, norm

from feedyard.feeds import FEEDS, TOPIC_TABLES
from feedyard.plans import batch, jobs
from feedyard.plans.reports import REPORTS
from feedyard.sources.tables import table_path


def multiset(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=str)


def test_batch_reports_equal_standalone_queries_and_rerun(spark, scratch):
    folder = data_dir("odd")
    topics = {f: table_path(folder, TOPIC_TABLES[f]) for f in FEEDS}
    stored = batch.run_batch(spark, topics, scratch + "/first")
    assert tuple(stored) == REPORTS
    first = {name: multiset(df) for name, df in stored.items()}
    for name in REPORTS:
        assert first[name] == multiset(getattr(jobs, name)(spark, folder)), name
    again = batch.run_batch(spark, topics, scratch + "/second")
    assert {name: multiset(df) for name, df in again.items()} == first
    counts = {r.report: r.row_count for r in batch.report_row_counts(again).collect()}
    assert counts == {name: len(rows) for name, rows in first.items()}


def test_batch_sets_aside_unreadable_records(spark, scratch):
    folder = data_dir("odd")
    topics = {f: table_path(folder, TOPIC_TABLES[f]) for f in FEEDS}
    batch.run_batch(spark, topics, scratch + "/run")
    aside = sum(batch.read_set_aside(spark, f"{scratch}/run/clean/{f}", f).count() for f in FEEDS)
    quarantined = jobs.quarantine_malformed_records(spark, folder, out=scratch + "/q").count()
    assert aside == quarantined > 0
    for f in FEEDS:
        clean = batch.read_clean_table(spark, f"{scratch}/run/clean/{f}", f)
        assert multiset(clean) == multiset(jobs.clean_rows(spark, folder, f))


def test_batch_over_landed_topic_files(spark, scratch):
    """Sources landed as JSON lines per partition give the same reports as their clean rows."""
    from feedyard.operators.cleaning import clean_feed
    from feedyard.plans import reports as R
    from feedyard.sources.topics import read_landed_topic

    folder = data_dir("sf0.001")
    jobs.ingest_sources_to_topics(spark, folder, partitions=3, out=scratch + "/landing").count()
    counts = {r.report: r.row_count for r in jobs.batch_reports_run(
        spark, folder, out=scratch + "/out", landed_root=scratch + "/landing").collect()}
    clean = {f: clean_feed(read_landed_topic(spark, scratch + "/landing", f"feed.{f}", FEEDS[f]), f)
             for f in FEEDS}
    want = R.all_reports(clean["pin"], clean["geo"], clean["user"])
    assert counts == {name: df.count() for name, df in want.items()}
    only0 = {r.report: r.row_count for r in jobs.batch_reports_run(
        spark, folder, out=scratch + "/out0", landed_root=scratch + "/landing",
        partitions=[0]).collect()}
    assert only0["users_joined_by_year"] <= counts["users_joined_by_year"]
