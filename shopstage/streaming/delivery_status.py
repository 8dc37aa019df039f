"""Each shipment's latest tracking status, kept current from the tracking-event stream.

Events arrive in any order and late reports are never dropped.  Every micro-batch upserts
the newest loaded version of its events into a table partitioned by the day an event was
created, so it rewrites only the days it touches.  A shipment's status is read off that
table by the same plan as the batch report, so an event that a later version moves to
another shipment counts for that one alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstage.plans.analytics.delivery import latest_delivery_status
from shopstage.session import fresh_dir
from shopstage.sinks import DAY, EntityTable
from shopstage.sources.feeds import BATCH_ID, FULFILLMENT_EVENTS, RUNTIME
from shopstage.streaming.source import feed_stream, run_until_caught_up

EVENT_KEY = ("source_table", "id")


def upsert_events(table: EntityTable, batch: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch of raw event rows; a replayed one is skipped."""
    last = table.last_tag()
    if last is not None and batch_id <= last:
        return
    old = table.rows_with(batch, EVENT_KEY)
    if old is not None:
        batch = old.select(*batch.columns).unionByName(batch)
    newest = Window.partitionBy(*EVENT_KEY).orderBy(F.col(RUNTIME).desc(), F.col(BATCH_ID).desc())
    table.merge(batch.withColumn("__rank", F.row_number().over(newest)).where("__rank = 1").drop("__rank"), EVENT_KEY, tag=batch_id)


def stream_delivery_status(spark: SparkSession, data_dir: str, target_dir: str | None = None,
                           checkpoint_dir: str | None = None, feed_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything in ``data_dir`` (or the load files in ``feed_dir``),
    resuming from ``checkpoint_dir`` when given, at most ``max_files_per_trigger`` files at a
    time, and return the status of each shipment."""
    target_dir = target_dir or fresh_dir(spark, "delivery-status")
    checkpoint_dir = checkpoint_dir or f"{target_dir}/_checkpoint"
    table = EntityTable(spark, f"{target_dir}/events", "created_at", ("fulfillment_id",), EVENT_KEY)
    events = feed_stream(spark, data_dir, FULFILLMENT_EVENTS, max_files_per_trigger, feed_dir)
    query = (events.writeStream.foreachBatch(lambda batch, batch_id: upsert_events(table, batch, batch_id))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_until_caught_up(query)
    stored = table.read()
    return latest_delivery_status(spark.createDataFrame([], events.schema) if stored is None else stored.drop(DAY))
