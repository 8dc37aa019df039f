"""Staged order lines kept current from the order feed read as a stream.

Every micro-batch is staged with the same plan as the batch job.  For each order it
touches, the batch rows and the stored rows compete by batch runtime: the newest version
replaces all of the order's stored lines (so a line dropped upstream disappears), and a
version tied with the stored one adds its rows.  Only day partitions holding a touched
order are rewritten, and a replayed micro-batch is recognised by its id and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstage.config import StageConfig
from shopstage.operators.rates import RateTable
from shopstage.plans.orders import build_order_line_items
from shopstage.session import fresh_dir
from shopstage.sinks import DAY, EntityTable
from shopstage.sources.feeds import ORDERS, RUNTIME
from shopstage.streaming.source import feed_stream, run_until_caught_up

ORDER_KEY = ("brand", "store", "order_id")


def upsert_order_lines(table: EntityTable, raw: DataFrame, rates: RateTable | None,
                       cfg: StageConfig, batch_id: int) -> None:
    """Stage one micro-batch of raw order rows and merge it into ``table``."""
    last = table.last_tag()
    if last is not None and batch_id <= last:
        return
    built = build_order_line_items(raw, rates, cfg).checkpoint(eager=True)
    old = table.rows_with(built, ORDER_KEY)
    if old is not None:
        both = old.select(*built.columns).unionByName(built)
        w = Window.partitionBy(*ORDER_KEY).orderBy(F.col(RUNTIME).desc())
        built = (both.withColumn("__rank", F.dense_rank().over(w)).where(F.col("__rank") == 1)
                 .drop("__rank"))
    table.merge(built, list(ORDER_KEY), tag=batch_id)


def stream_order_line_items(spark: SparkSession, data_dir: str, target_dir: str | None = None,
                            checkpoint_dir: str | None = None, feed_dir: str | None = None,
                            cfg: StageConfig = StageConfig(),
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything in ``data_dir`` (or the load files in ``feed_dir``),
    resuming from ``checkpoint_dir`` when given, at most ``max_files_per_trigger`` files at a
    time, and return the staged order lines."""
    target_dir = target_dir or fresh_dir(spark, "order-lines")
    checkpoint_dir = checkpoint_dir or f"{target_dir}/_checkpoint"
    table = EntityTable(spark, f"{target_dir}/order_line_items", "created_at",
                        ("order_id", "line_items_id"), ORDER_KEY)
    rates = RateTable.load(spark, data_dir, cfg)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_order_lines(table, batch, rates, cfg, batch_id)

    query = (feed_stream(spark, data_dir, ORDERS, max_files_per_trigger, feed_dir).writeStream.foreachBatch(upsert)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_until_caught_up(query)
    out = table.read()
    return out.drop(DAY) if out is not None else build_order_line_items(
        spark.read.parquet(f"{data_dir}/order_feed.parquet").limit(0), rates, cfg)
