"""Reports on the raw feeds themselves: which raw tables exist and are read, how often
rows are re-delivered, and the country behind store and currency codes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstage.functions.columns import store_country
from shopstage.plans.analytics.current import ORDER_ROWS, tagged
from shopstage.sources.feeds import ALL_FEEDS, RUNTIME, FeedSpec, feed_filter, select_feed


def discover_feed_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per input table and raw table name: whether the feed's job reads it,
    brand, store and the raw row count."""
    parts = []
    for spec in ALL_FEEDS:
        counts = tables[spec.table].groupBy("source_table").agg(F.count(F.lit(1)).alias("raw_rows"))
        parts.append(tagged(counts).select(
            F.lit(spec.table).alias("feed"), "source_table",
            F.coalesce(feed_filter(spec), F.lit(False)).alias("selected"), "brand", "store", "raw_rows"))
    return reduce(DataFrame.unionByName, parts)


def _duplicates(spec: FeedSpec, df: DataFrame) -> DataFrame:
    key = df.columns[0]
    raw = df.groupBy("source_table").agg(F.count(F.lit(1)).alias("raw_rows"),
                                         F.countDistinct(key).alias("records"))
    distinct = df.distinct()
    dcount = distinct.groupBy("source_table").agg(F.count(F.lit(1)).alias("distinct_rows"))
    per_runtime = (distinct.where(F.col(key).isNotNull())
                   .groupBy("source_table", key, RUNTIME).agg(F.count(F.lit(1)).alias("n")))
    per_record = per_runtime.groupBy("source_table", key).agg(F.max_by("n", RUNTIME).alias("n_top"))
    tied = per_record.groupBy("source_table").agg(F.count_if(F.col("n_top") >= 2).alias("tied_records"))
    out = raw.join(dcount, "source_table").join(tied, "source_table", "left")
    return out.select(F.lit(spec.table).alias("feed"), "source_table", "raw_rows", "distinct_rows",
                      "records", F.coalesce("tied_records", F.lit(0)).cast("bigint").alias("tied_records"))


def duplicate_delivery_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per input table and raw table: rows, distinct rows, distinct records and records
    whose newest runtime holds two or more different rows."""
    return reduce(DataFrame.unionByName, [_duplicates(s, tables[s.table]) for s in ALL_FEEDS])


def store_country_names(order_feed: DataFrame) -> DataFrame:
    """Country names of the store and currency codes seen on the orders feed."""
    o = tagged(select_feed(order_feed, ORDER_ROWS)).select("store", "currency").distinct()
    return o.select("store", "currency", store_country("store").alias("store_country"),
                    store_country("currency").alias("currency_country"))
