"""Bulk publishing of encoded records, one destination per feed.

Each task sends its own rows, so publishing scales with the cluster instead of
one request per row.  ``kafka`` writes to a broker (the connector must be on
the class path); any file format writes one folder per destination, which is
how tests and file-based transports receive the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_records(encoded: DataFrame, target: str, fmt: str = "kafka",
                    options: dict[str, str] | None = None) -> None:
    """Sends rows with ``destination``, ``key`` and ``value`` columns.

    For ``kafka``, ``target`` is the bootstrap server list and ``destination``
    the topic.  For a file format, ``target`` is a folder and each destination
    gets a ``destination=<name>`` sub-folder.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        (encoded.select(F.col("destination").alias("topic"),
                        F.col("key").cast("string").alias("key"),
                        F.col("value").cast("string").alias("value"))
                .write.format("kafka").option("kafka.bootstrap.servers", target)
                .options(**opts).save())
        return
    (encoded.select("destination", "key", "value")
            .write.mode(opts.pop("mode", "append")).format(fmt).options(**opts)
            .partitionBy("destination").save(target))
