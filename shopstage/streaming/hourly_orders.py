"""New orders per brand, store and hour of creation, counted from the order feed stream.

Each raw order (raw table and id) is counted once in each hour that its versions name; the
de-duplication state holds one entry per order, and no row is dropped for lateness.  The
running counts are upserted into a day-partitioned table every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstage.config import StageConfig
from shopstage.plans.analytics.current import ORDER_ROWS, tagged
from shopstage.session import fresh_dir
from shopstage.sinks import EntityTable
from shopstage.streaming.source import feed_stream, run_until_caught_up

KEY = ("brand", "store", "hour")


def hourly_counts(orders: DataFrame, cfg: StageConfig = StageConfig()) -> DataFrame:
    """Streaming plan: distinct raw orders counted per brand, store and creation hour."""
    hour = F.date_trunc("hour", F.col("created_at")).cast("timestamp_ntz")
    first = orders.select("source_table", "id", hour.alias("hour")).dropDuplicates(["source_table", "id", "hour"])
    return (tagged(first, cfg).groupBy("brand", "store", "hour")
            .agg(F.count(F.lit(1)).alias("new_orders")))


def stream_hourly_new_orders(spark: SparkSession, data_dir: str, target_dir: str | None = None,
                             checkpoint_dir: str | None = None, feed_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything in ``data_dir`` (or the load files in ``feed_dir``),
    resuming from ``checkpoint_dir`` when given, at most ``max_files_per_trigger`` files at a
    time, and return the hourly counts table."""
    target_dir = target_dir or fresh_dir(spark, "hourly-orders")
    checkpoint_dir = checkpoint_dir or f"{target_dir}/_checkpoint"
    table = EntityTable(spark, f"{target_dir}/counts", "hour", ("brand", "store"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        last = table.last_tag()
        if last is not None and batch_id <= last:
            return
        table.merge(batch, KEY, tag=batch_id)

    counts = hourly_counts(feed_stream(spark, data_dir, ORDER_ROWS, max_files_per_trigger, feed_dir))
    query = (counts.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_until_caught_up(query)
    out = table.read()
    if out is None:
        return spark.createDataFrame([], "brand string, store string, hour timestamp_ntz, new_orders bigint")
    return out.select("brand", "store", "hour", "new_orders")
