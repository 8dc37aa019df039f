"""Raw feeds read as streams, and the shared plumbing of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopstage.sources.feeds import FeedSpec, read_table, select_feed


def feed_stream(spark: SparkSession, data_dir: str, spec: FeedSpec,
                max_files_per_trigger: int | None = None, feed_dir: str | None = None) -> DataFrame:
    """The rows of one feed as a stream, filtered to the feed's raw tables.

    By default the stream reads ``<data_dir>/<table>.parquet``, one file or a folder of part
    files; with ``feed_dir`` it reads every Parquet file landing in that folder, so new load
    files are picked up as they arrive.
    """
    if feed_dir is not None:
        schema = spark.read.parquet(feed_dir).schema
        reader = spark.readStream.schema(schema)
        path = feed_dir
    else:
        schema = read_table(spark, data_dir, spec.table).schema
        reader = spark.readStream.schema(schema)
        path = f"{data_dir.rstrip('/')}/{spec.table}[.]parquet"  # a pattern fits a file and a folder alike
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return select_feed(reader.parquet(path), spec)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything present; raises its
    failure, if any."""
    query.awaitTermination()
