"""Streaming jobs that decode a feed's stream, clean it and append to its table.

The stream is decoded and cleaned with the batch functions, so the table
equals the batch cleaner's output over the same records whatever the batch
sizes.  Each micro-batch is a single stage with no shuffle and no state; the
file sink's log and the checkpoint make a restart neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedyard.feeds import FEEDS
from feedyard.operators.cleaning import clean_feed
from feedyard.sources.streams import read_feed_stream


def clean_feed_stream(spark: SparkSession, source: str | None, feed: str, fmt: str = "parquet",
                      options: dict[str, str] | None = None,
                      columns: dict[str, str] | None = None) -> DataFrame:
    """The clean rows of one feed's stream, as a streaming DataFrame.

    ``columns`` maps a stream connector's column names onto the stream layout.
    """
    return clean_feed(read_feed_stream(spark, source, FEEDS[feed], fmt, options, columns), feed)


def write_feed_table(stream: DataFrame, table: str, checkpoint: str, fmt: str = "parquet",
                     available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Appends a clean stream to ``table``; progress lives in ``checkpoint``.

    ``available_now`` processes what has arrived and stops (for scheduled
    runs); otherwise ``processing_time`` sets the trigger interval.
    """
    writer = (stream.writeStream.format(fmt).outputMode("append")
                    .option("path", table).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_clean_stream(spark: SparkSession, source: str | None, feed: str, table: str,
                     checkpoint: str, source_format: str = "parquet",
                     source_options: dict[str, str] | None = None, table_format: str = "parquet",
                     columns: dict[str, str] | None = None) -> StreamingQuery:
    """Reads, cleans and appends one feed's stream until the available input is done."""
    stream = clean_feed_stream(spark, source, feed, source_format, source_options, columns)
    query = write_feed_table(stream, table, checkpoint, table_format)
    query.awaitTermination()
    return query
