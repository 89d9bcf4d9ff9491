"""Incremental loading of landed topics into the clean tables.

Each feed's topic is read as a stream (new files of a landed topic folder, or
new records of a Kafka topic), so every run picks up only records not yet
loaded; progress lives in the checkpoint.  Every record is parsed once and
cleaned as in batch, and rows are appended to the clean table by ``_status``
through the file sink, whose log makes each micro-batch count exactly once
even when it is replayed after a failure.  Rows that are not records land in
the ``_status=not_object`` folder: set aside, never fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedyard.sources.tables import keep_schema, read_partitioned
from feedyard.feeds import TOPIC_SCHEMA
from feedyard.plans.batch import CLEAN_STATUSES, staged_clean_rows
from feedyard.sources.topics import kafka_topic_rows


def load_topic_increment(spark: SparkSession, topic: str, feed: str, table: str,
                         checkpoint: str, max_files_per_trigger: int | None = None,
                         source_format: str = "parquet",
                         source_options: dict[str, str] | None = None) -> StreamingQuery:
    """Loads the not yet loaded records of one topic and stops.

    ``topic`` is a folder (or glob) of topic-layout files; with
    ``source_format="kafka"`` it is the topic name and ``source_options`` carry
    the broker settings, and the Kafka rows are mapped to the topic layout.
    """
    opts = dict(source_options or {})
    if source_format == "kafka":
        reader = spark.readStream.format("kafka").options(**opts).option("subscribe", topic)
        stream = kafka_topic_rows(reader.load())
    else:
        reader = spark.readStream.format(source_format).schema(TOPIC_SCHEMA).options(**opts)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        stream = reader.load(topic)
    rows = staged_clean_rows(stream, feed)
    keep_schema(rows, table)
    query = (rows.writeStream.format("parquet")
             .outputMode("append").partitionBy("_status")
             .option("path", table).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_loaded_table(spark: SparkSession, table: str) -> DataFrame:
    """The clean rows loaded so far (set-aside records excluded)."""
    return read_partitioned(spark, table).where(F.col("_status").isin(*CLEAN_STATUSES))
