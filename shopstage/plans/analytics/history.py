"""Histories built from the stream of loaded record versions.

Every report here partitions its windows by the same record key, so the version rows
are shuffled once and all steps (collapse tied loads, detect changes, close intervals)
run in that one partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstage.config import LOOKBACK_MS
from shopstage.functions.columns import MONEY, id_text, money
from shopstage.plans.analytics.current import ORDER_ROWS, tagged
from shopstage.operators.versions import latest_row
from shopstage.sources.feeds import BATCH_ID, CUSTOMERS, PRODUCTS, RUNTIME, select_feed


def change_history(versions: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                   valid_from: str, order: Sequence[Column] | None = None) -> DataFrame:
    """One row per run of equal ``tracked`` values (NULLs equal) in each key's versions.

    ``versions`` holds one row per loaded version, ordered by ``order`` (default: batch
    runtime).  Adds ``first_runtime``, ``valid_from`` (the first version's
    ``valid_from`` column), ``valid_to`` (the next run's ``valid_from``) and
    ``is_current``.
    """
    order = list(order) if order is not None else [F.col(RUNTIME).asc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    state = F.struct(*[F.col(c) for c in tracked])
    flagged = versions.withColumns({
        "__first": F.row_number().over(w) == 1,
        "__prev": F.lag(state).over(w),
    })
    starts = flagged.where(F.col("__first") | ~state.eqNullSafe(F.col("__prev")))
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return starts.withColumns({
        "first_runtime": F.col(RUNTIME),
        "valid_from": F.col(valid_from),
        "valid_to": F.lead(valid_from).over(w2),
        "is_current": F.lead(RUNTIME).over(w2).isNull(),
    }).drop("__first", "__prev")


def one_per_runtime(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse each key's rows sharing a batch runtime to the one of greatest batch id
    (copies of a row are reduced before the shuffle)."""
    return latest_row(df, [*keys, RUNTIME])


def order_status_history(order_feed: DataFrame) -> DataFrame:
    """Each order's financial and fulfillment status over its loaded versions."""
    keys = ["source_table", "id"]
    v = one_per_runtime(select_feed(order_feed, ORDER_ROWS), keys)
    h = change_history(v, keys, ["financial_status", "fulfillment_status"], "updated_at")
    return tagged(h).select("brand", "store", F.col("id").alias("order_id"), "first_runtime",
                            "financial_status", "fulfillment_status", "valid_from", "valid_to",
                            "is_current")


def customer_history_scd2(customer_feed: DataFrame) -> DataFrame:
    """Each customer's email (trimmed, lower-cased), state, tags and marketing consent
    over its loaded versions."""
    keys = ["source_table", "id"]
    v = one_per_runtime(select_feed(customer_feed, CUSTOMERS), keys)
    v = v.withColumn("email", F.lower(F.trim(F.col("email"))))
    h = change_history(v, keys, ["email", "state", "tags", "accepts_marketing"], "updated_at")
    return tagged(h).select("brand", "store", F.col("id").alias("customer_id"), "first_runtime",
                            "email", "state", "tags", "accepts_marketing", "valid_from",
                            "valid_to", "is_current")


def variant_price_history(product_feed: DataFrame) -> DataFrame:
    """Each variant's price (compared as decimal) over the loaded product versions that
    list it, across all store tables."""
    v = (select_feed(product_feed, PRODUCTS)
         .select("source_table", RUNTIME, BATCH_ID, F.explode("variants").alias("v"))
         .select("source_table", RUNTIME, BATCH_ID, F.col("v.id").alias("variant_id"),
                 money("v.price").alias("price"), F.col("v.updated_at").alias("variant_updated_at"))
         .where(F.col("variant_id").isNotNull()))
    order = [F.col(RUNTIME).asc(), F.col(BATCH_ID).asc(), F.col("source_table").asc(),
             F.col("price").asc_nulls_first(), F.col("variant_updated_at").asc_nulls_first()]
    w = Window.partitionBy("variant_id", RUNTIME, BATCH_ID).orderBy(*order[2:])
    one = v.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r")
    h = change_history(one, ["variant_id"], ["price"], "variant_updated_at", order)
    return h.select("variant_id", "first_runtime", F.col("price").cast(MONEY).alias("price"),
                    "valid_from", "valid_to")


def removed_order_lines(order_feed: DataFrame) -> DataFrame:
    """Order lines held by an older version of an order but by no row of its newest."""
    rows = select_feed(order_feed, ORDER_ROWS)
    newest = rows.groupBy("source_table", "id").agg(F.max(RUNTIME).alias("__newest"))
    lines = rows.select("source_table", "id", RUNTIME,
                        F.explode(F.col("line_items.id")).alias("line_id")).where(F.col("line_id").isNotNull())
    seen = lines.groupBy("source_table", "id", "line_id").agg(F.max(RUNTIME).alias("last_seen_runtime"))
    gone = (seen.join(newest, [seen["source_table"].eqNullSafe(newest["source_table"]),
                               seen["id"].eqNullSafe(newest["id"])])
            .where(F.col("last_seen_runtime") < F.col("__newest"))
            .select(seen["source_table"], seen["id"], "line_id", "last_seen_runtime"))
    return tagged(gone).select("brand", "store", id_text("id").alias("order_id"),
                               id_text("line_id").alias("line_items_id"), "last_seen_runtime")


def late_arriving_versions(order_feed: DataFrame, lookback_ms: int = LOOKBACK_MS) -> DataFrame:
    """Order versions loaded more than the look-back after they changed, per store."""
    rows = tagged(select_feed(order_feed, ORDER_ROWS))
    delay = F.col(RUNTIME) - F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                              F.col("updated_at"))
    rows = rows.withColumn("__delay", delay)
    return (rows.groupBy("brand", "store")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("__delay") > lookback_ms).alias("late_rows"),
                 F.floor(F.max("__delay") / F.lit(86_400_000)).cast("bigint").alias("max_delay_days")))
