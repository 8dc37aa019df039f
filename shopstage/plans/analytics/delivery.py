"""Shipment reports from tracking events, fulfillments and checkouts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstage.operators.flatten import narrow
from shopstage.plans.analytics.current import current_of, current_orders, hours_between, month_of
from shopstage.sources.feeds import CHECKOUTS, FULFILLMENT_EVENTS

DEFAULT_NOW = datetime(2025, 7, 3, 0, 0, 0)


def _ntz(t: datetime):
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def current_events(event_feed: DataFrame) -> DataFrame:
    return current_of(event_feed, FULFILLMENT_EVENTS)


def shipment_status(events: DataFrame) -> DataFrame:
    """Per fulfillment: its latest event (greatest happened_at, then created_at, then
    id, NULLs last), the number of its events and whether any of them reports delivery.

    An aggregation, not a window: each map task pre-reduces its events per shipment, so
    a shipment with very many events is never gathered whole in one task."""
    ev = events.where(F.col("fulfillment_id").isNotNull())
    order = F.struct(F.col("happened_at").isNotNull(), F.col("happened_at"),
                     F.col("created_at").isNotNull(), F.col("created_at"),
                     F.col("id").isNotNull(), F.col("id"))
    latest = F.max_by(F.struct("order_id", "status", "happened_at"), order)
    agg = ev.groupBy("fulfillment_id").agg(
        latest.alias("__latest"), F.count(F.lit(1)).alias("events"),
        F.max((F.col("status") == "delivered").cast("int")).alias("__delivered"))
    return agg.select("fulfillment_id", F.col("__latest.order_id").alias("order_id"),
                      F.col("__latest.status").alias("status"),
                      F.col("__latest.happened_at").alias("happened_at"), "events", "__delivered")


def latest_delivery_status(event_feed: DataFrame) -> DataFrame:
    """Latest tracking status of every shipment, by when events happened (not when they
    were reported)."""
    s = shipment_status(current_events(event_feed))
    return s.select("fulfillment_id", "order_id", "status", "happened_at", "events")


def delivery_exceptions(event_feed: DataFrame, now: datetime = DEFAULT_NOW,
                        stall_days: int = 14) -> DataFrame:
    """Shipments whose latest status is a failure or attempted delivery, or that were
    never delivered and have had no event for ``stall_days`` days."""
    s = shipment_status(current_events(event_feed))
    stalled = (F.coalesce(F.col("__delivered"), F.lit(0)) == 0) & (
        F.col("happened_at") < _ntz(now - timedelta(days=stall_days)))
    reason = (F.when(F.col("status") == "failure", F.lit("failure"))
              .when(F.col("status") == "attempted_delivery", F.lit("attempted_delivery"))
              .when(stalled, F.lit("stalled")))
    return (s.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("fulfillment_id", "order_id", "reason", F.col("status").alias("last_status"),
                    F.col("happened_at").alias("last_happened_at")))


def carrier_transit_time(order_feed: DataFrame, event_feed: DataFrame) -> DataFrame:
    """Delivered fulfillments and their average hours from fulfillment to delivery per
    tracking company."""
    ful = current_orders(order_feed).select(
        F.explode(narrow("fulfillments", ["id", "tracking_company", "created_at"])).alias("f")).select(
        F.col("f.id").alias("fulfillment_id"), F.col("f.tracking_company").alias("tracking_company"),
        F.col("f.created_at").alias("shipped_at"))
    delivered = (current_events(event_feed).where(F.col("status") == "delivered")
                 .groupBy("fulfillment_id").agg(F.min("happened_at").alias("delivered_at")))
    j = ful.join(delivered, "fulfillment_id")
    return (j.groupBy("tracking_company")
            .agg(F.count(F.lit(1)).alias("delivered"),
                 F.avg(hours_between(F.col("shipped_at"), F.col("delivered_at"))).alias("avg_transit_hours")))


def fulfillment_lead_time(order_feed: DataFrame) -> DataFrame:
    """Hours from order creation to its first fulfillment, per store and month."""
    o = current_orders(order_feed)
    first = F.array_min(F.filter(F.col("fulfillments.created_at"), lambda t: t.isNotNull()))
    o = o.withColumn("__first", first).where(F.col("__first").isNotNull())
    lead = hours_between(F.col("created_at"), F.col("__first"))
    return (o.groupBy("brand", "store", month_of("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("fulfilled_orders"), F.avg(lead).alias("avg_hours"),
                 F.max(lead).alias("max_hours")))


def checkout_recovery_rate(checkout_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Share of abandoned checkouts later completed (or matched to an order's cart), per
    store and week (Monday-based)."""
    c = current_of(checkout_feed, CHECKOUTS)
    carts = (current_orders(order_feed).where(F.col("cart_token").isNotNull())
             .select(F.col("cart_token").alias("__cart")).distinct()
             .withColumn("__ordered", F.lit(True)))
    j = c.join(carts, c["cart_token"] == carts["__cart"], "left")
    recovered = F.col("completed_at").isNotNull() | F.coalesce(F.col("__ordered"), F.lit(False))
    week = F.to_date(F.date_trunc("week", F.col("created_at")))
    agg = (j.groupBy("brand", "store", week.alias("week"))
           .agg(F.count(F.lit(1)).alias("checkouts"), F.count_if(recovered).alias("recovered")))
    return agg.withColumn("recovery_rate", F.col("recovered") / F.col("checkouts"))
