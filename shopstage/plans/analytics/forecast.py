"""Daily demand forecast per product variant and store.

The forecast for a future day is the variant's average units on that weekday over the
last ``history_weeks`` weeks before the forecast date (days without sales count as zero):
a seasonal mean that captures the weekly cycle of storefront demand.  Each series'
seven weekday means are computed in one grouping and the future days are generated per
series, so no join or calendar table is needed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstage.operators.flatten import narrow
from shopstage.plans.analytics.current import current_orders


def daily_units(order_feed: DataFrame) -> DataFrame:
    """Units sold per brand, store, variant and day, from current order lines."""
    lines = current_orders(order_feed).select(
        "brand", "store", F.to_date("created_at").alias("day"),
        F.explode(narrow("line_items", ["variant_id", "quantity"])).alias("li"))
    return (lines.where(F.col("li.variant_id").isNotNull())
            .groupBy("brand", "store", F.col("li.variant_id").alias("variant_id"), "day")
            .agg(F.sum(F.coalesce(F.col("li.quantity"), F.lit(0))).alias("units")))


def variant_demand_forecast(order_feed: DataFrame, as_of: date | None = None,
                            horizon_days: int = 28, history_weeks: int = 8) -> DataFrame:
    """Forecast units for each of the ``horizon_days`` days after ``as_of`` (default: the
    last day with a current order) for every variant and store ever sold; one without
    sales in the last ``history_weeks`` weeks is forecast at zero."""
    daily = daily_units(order_feed)
    if as_of is None:
        as_of = daily.agg(F.max("day")).first()[0]
    if as_of is None:
        return daily.select("brand", "store", "variant_id", F.col("day").alias("forecast_date"),
                            F.col("units").cast("double").alias("forecast_units")).limit(0)
    start = F.date_sub(F.lit(as_of), history_weeks * 7 - 1)
    dow = F.when(F.col("day") >= start, F.dayofweek("day"))
    means = daily.where(F.col("day") <= F.lit(as_of)).groupBy("brand", "store", "variant_id").agg(
        F.array(*[(F.sum(F.when(dow == d, F.col("units")).otherwise(0)) / F.lit(history_weeks))
                  .cast("double") for d in range(1, 8)]).alias("__means"))
    future = F.sequence(F.date_add(F.lit(as_of), 1), F.date_add(F.lit(as_of), horizon_days))
    out = means.select("brand", "store", "variant_id", "__means",
                       F.explode(future).alias("forecast_date"))
    return out.select("brand", "store", "variant_id", "forecast_date",
                      F.element_at("__means", F.dayofweek("forecast_date")).alias("forecast_units"))
