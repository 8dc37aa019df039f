"""Current records of each feed, the common input of the reports.

A record's current version is its row of greatest batch runtime, then greatest batch id,
per raw table and id (rows equal in raw table, id and batch id are copies).  Orders and
payments flagged as tests are left out of sales figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstage.config import StageConfig
from shopstage.operators.versions import current_rows, latest_row
from shopstage.sources import feeds
from shopstage.sources.feeds import FeedSpec, brand_column, select_feed, store_column

# Reports read the orders feed by its name pattern and the two common exclusions.
ORDER_ROWS = FeedSpec("order_feed", "orders")

DEFAULT = StageConfig()


def tagged(df: DataFrame, cfg: StageConfig = DEFAULT) -> DataFrame:
    return df.withColumns({"brand": brand_column(cfg), "store": store_column(cfg)})


def current_orders(order_feed: DataFrame, cfg: StageConfig = DEFAULT) -> DataFrame:
    """One current, non-test row per raw table and order, tagged with brand and store."""
    rows = current_rows(select_feed(order_feed, ORDER_ROWS))
    return tagged(rows.where(F.col("test") == F.lit(False)), cfg)


def current_of(feed: DataFrame, spec: FeedSpec, cfg: StageConfig = DEFAULT) -> DataFrame:
    """One current row per raw table and id of any feed, tagged with brand and store."""
    return tagged(current_rows(select_feed(feed, spec)), cfg)


def current_refunds(refund_feed: DataFrame) -> DataFrame:
    """One current row per refund id across all store tables: greatest runtime, then
    greatest batch id, then the smallest raw table name."""
    return latest_row(select_feed(refund_feed, feeds.REFUNDS), ["id"],
                      [F.col("source_table").asc()])


def month_of(c: str | Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(F.to_date(col), "month")


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end`` (zone-free timestamps)."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3.6e9)

