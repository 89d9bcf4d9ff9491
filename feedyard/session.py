"""Where jobs keep the tables they write.

Jobs that materialise a table (clean feeds, joined tables, quarantine folders,
stream sinks and their checkpoints) put it under the shared folder the cluster
names in ``spark.checkpoint.dir``, so that every executor can read it and a
lost executor never loses a finished stage.  Only a local-mode session with
no such setting gets a folder of its own, since there the machine's disk is
the shared disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured(spark: SparkSession) -> str | None:
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When none is configured, a local-mode session gets a new folder; on a
    cluster this is an error, because a machine-local folder is not shared.
    """
    root = _configured(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedyard-"))
        root = _configured(spark)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/feedyard/{job}/{uuid.uuid4().hex}"
