"""Orders whose money did not arrive in time, kept current from two streams.

Orders and payments are read as one stream.  Every micro-batch upserts the newest version of
its records into two slim tables, so an order finds its payments whichever came first, and a
version that arrives late corrects what an older one said.  Both tables remember the last
micro-batch they took: after a stop, the one that is replayed is skipped where it was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstage.functions.columns import money
from shopstage.operators.versions import current_rows
from shopstage.plans.analytics.current import ORDER_ROWS, tagged
from shopstage.session import fresh_dir
from shopstage.sinks import EntityTable
from shopstage.sources.feeds import TRANSACTIONS
from shopstage.streaming.source import feed_stream, run_until_caught_up

RECORD = ("source_table", "id")
LOADED = "source_table string, id bigint, _loader_batch_runtime bigint, _loader_batch_id bigint, created_at timestamp_ntz"
ORDER = "currency string, total_price string, cancelled_at timestamp_ntz, test boolean"
PAYMENT = "order_id bigint, kind string, status string"


def _names(columns: str) -> list[str]:
    return [c.split()[0] for c in columns.split(", ")]


def unpaid(orders: DataFrame, payments: DataFrame, hours: int = 24) -> DataFrame:
    """Current ``orders`` that no successful sale or capture among ``payments`` paid within ``hours``."""
    paid = (payments.where("status = 'success' AND kind IN ('sale', 'capture')")
            .groupBy(F.col("order_id").alias("__order")).agg(F.min("created_at").alias("paid_at")))
    due = orders.where(~F.col("test") & F.col("cancelled_at").isNull() & (money("total_price") > 0))
    late = F.col("paid_at").isNull() | (F.col("paid_at") > F.col("created_at") + F.expr(f"INTERVAL {int(hours)} HOURS"))
    return tagged(due.join(paid, due["id"] == paid["__order"], "left").where(late)).select(
        "brand", "store", F.col("id").alias("order_id"), "created_at", "currency", money("total_price").alias("total_price"), "paid_at")


def _upsert(table: EntityTable, batch: DataFrame, batch_id: int) -> None:
    last = table.last_tag()
    if last is not None and batch_id <= last:
        return
    old = table.rows_with(batch, RECORD)
    table.merge(current_rows(batch if old is None else old.select(*batch.columns).unionByName(batch)), RECORD, tag=batch_id)


def stream_unpaid_orders(spark: SparkSession, data_dir: str, target_dir: str | None = None, checkpoint_dir: str | None = None,
                         hours: int = 24, max_files_per_trigger: int | None = None,
                         order_dir: str | None = None, payment_dir: str | None = None) -> DataFrame:
    """Run both streams over everything in ``data_dir`` (or the load files in ``order_dir`` and
    ``payment_dir``), resuming from ``checkpoint_dir`` when given, and return the unpaid orders."""
    target_dir = target_dir or fresh_dir(spark, "unpaid-orders")
    checkpoint_dir = checkpoint_dir or f"{target_dir}/_checkpoint"
    tables = {kind: EntityTable(spark, f"{target_dir}/{kind}", "created_at", ("id",), RECORD) for kind in ("orders", "payments")}
    columns = {"orders": f"{LOADED}, {ORDER}", "payments": f"{LOADED}, {PAYMENT}"}

    def records(kind: str, feed: DataFrame) -> DataFrame:
        other = [F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in (PAYMENT if kind == "orders" else ORDER).split(", ")]
        rows = feed.select(*_names(columns[kind]), *other, F.lit(kind).alias("record"))
        return rows.select(*_names(f"{LOADED}, {ORDER}, {PAYMENT}"), "record")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        for kind, table in tables.items():
            _upsert(table, batch.where(F.col("record") == kind).select(*_names(columns[kind])), batch_id)

    arriving = records("orders", feed_stream(spark, data_dir, ORDER_ROWS, max_files_per_trigger, order_dir)).unionByName(
        records("payments", feed_stream(spark, data_dir, TRANSACTIONS, max_files_per_trigger, payment_dir)))
    query = arriving.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    run_until_caught_up(query)
    orders, payments = (spark.createDataFrame([], columns[kind]) if (stored := table.read()) is None else stored for kind, table in tables.items())
    return unpaid(orders, payments, hours)
