"""Where jobs keep the tables they write."""

from feedyard.session import new_run_dir, shared_root


def test_run_folders_live_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root and root.rstrip("/") == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(f"{root}/feedyard/job/") and b.startswith(f"{root}/feedyard/job/")
