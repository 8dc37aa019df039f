"""Stock reports from inventory snapshots and the product catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstage.plans.analytics.current import current_of
from shopstage.sources.feeds import BATCH_ID, INVENTORY_LEVELS, PRODUCTS, RUNTIME, select_feed


def _snapshot_order():
    return [F.col("updated_at").desc_nulls_last(), F.col(RUNTIME).desc_nulls_last(),
            F.col(BATCH_ID).desc_nulls_last(), F.col("available").desc_nulls_last()]


def inventory_on_hand(level_feed: DataFrame) -> DataFrame:
    """Latest available stock per inventory item and location."""
    s = select_feed(level_feed, INVENTORY_LEVELS)
    w = Window.partitionBy("inventory_item_id", "location_id").orderBy(*_snapshot_order())
    return (s.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1)
            .select("inventory_item_id", "location_id", "available",
                    F.col("updated_at").alias("as_of")))


def inventory_daily_snapshot(level_feed: DataFrame, through: date = date(2025, 7, 2)) -> DataFrame:
    """End-of-day available stock per item and location for every day from its first
    snapshot through ``through``; days without a snapshot carry the previous value."""
    s = select_feed(level_feed, INVENTORY_LEVELS).where(F.col("updated_at").isNotNull())
    s = s.withColumn("snapshot_date", F.to_date("updated_at"))
    day = Window.partitionBy("inventory_item_id", "location_id", "snapshot_date").orderBy(*_snapshot_order())
    daily = (s.withColumn("__r", F.row_number().over(day)).where(F.col("__r") == 1)
             .select("inventory_item_id", "location_id", "snapshot_date", "available"))
    nxt = F.lead("snapshot_date").over(
        Window.partitionBy("inventory_item_id", "location_id").orderBy("snapshot_date"))
    last_day = F.least(F.date_sub(nxt, 1), F.lit(through))
    spans = daily.withColumn("__last", last_day).where(F.col("snapshot_date") <= F.lit(through))
    return spans.select("inventory_item_id", "location_id",
                        F.explode(F.sequence("snapshot_date", "__last")).alias("snapshot_date"),
                        "available")


def stockout_variants(product_feed: DataFrame, level_feed: DataFrame) -> DataFrame:
    """Variants of current products whose stock summed over locations is zero or less."""
    p = current_of(product_feed, PRODUCTS)
    v = p.select(F.col("id").alias("product_id"), F.col("title").alias("product_title"),
                 F.explode("variants").alias("v")).select(
        F.col("v.id").alias("variant_id"), "product_id", F.col("v.sku").alias("sku"),
        F.col("product_title").alias("title"), F.col("v.inventory_item_id").alias("inventory_item_id"))
    v = v.where(F.col("variant_id").isNotNull())
    w = Window.partitionBy("variant_id").orderBy(F.col("product_id").asc_nulls_last(),
                                                 F.col("inventory_item_id").asc_nulls_last(),
                                                 F.col("sku").asc_nulls_last())
    v = v.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r")
    stock = inventory_on_hand(level_feed)
    j = v.join(stock, "inventory_item_id")
    agg = (j.groupBy("variant_id", "product_id", "sku", "title")
           .agg(F.sum(F.coalesce("available", F.lit(0))).cast("bigint").alias("total_available"),
                F.count(F.lit(1)).alias("locations")))
    return agg.where(F.col("total_available") <= 0).select(
        "variant_id", "product_id", "sku", "title", "total_available", "locations")
