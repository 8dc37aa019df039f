"""Entity tables of the single-record feeds: payments, checkouts, customers, catalog,
tracking events, stock levels and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstage.config import StageConfig
from shopstage.functions.columns import id_text, money, shift_time, with_sentinel
from shopstage.operators.flatten import unnest_outer
from shopstage.operators.rates import RateTable, attach_exchange_rate
from shopstage.operators.versions import earliest_version, latest_row, latest_version
from shopstage.plans.common import finish
from shopstage.sources.feeds import (
    BALANCE_TRANSACTIONS,
    CHECKOUTS,
    CUSTOMERS,
    DISPUTES,
    FULFILLMENT_EVENTS,
    INVENTORY_LEVELS,
    LOCATIONS,
    PRODUCTS,
    TRANSACTIONS,
    FeedSpec,
    incremental_scan,
    select_feed,
)


def _rows(feed: DataFrame, spec: FeedSpec, cfg: StageConfig, cutoff: int | None) -> DataFrame:
    return incremental_scan(select_feed(feed, spec, cfg.platform), cutoff)


def _typed(spec, cfg: StageConfig, struct: str | None = None, prefix: str | None = None):
    """Columns from (name, kind) pairs: m money, i id text, t time, r raw."""
    out = []
    for name, kind in spec:
        c = F.col(f"{struct}.{name}" if struct else name)
        if kind == "m":
            c = money(c)
        elif kind == "i":
            c = id_text(c)
        elif kind == "t":
            c = shift_time(c, cfg)
        out.append(c.alias(f"{prefix}_{name}" if prefix else name))
    return out


CHECKOUT_COLUMNS = [
    ("id", "i"), ("token", "r"), ("cart_token", "r"), ("email", "r"),
    ("buyer_accepts_marketing", "r"), ("created_at", "t"), ("updated_at", "t"),
    ("taxes_included", "r"), ("total_weight", "r"), ("currency", "r"), ("customer_locale", "r"),
    ("name", "r"), ("abandoned_checkout_url", "r"), ("source_name", "r"),
    ("presentment_currency", "r"), ("total_discounts", "m"), ("total_line_items_price", "m"),
    ("total_price", "m"), ("total_tax", "m"), ("subtotal_price", "m"), ("landing_site", "r"),
    ("referring_site", "r"), ("gateway", "r"), ("completed_at", "t"),
]


def build_abandoned_checkouts(checkout_feed: DataFrame, rates: RateTable | None,
                              cfg: StageConfig, cutoff: int | None = None) -> DataFrame:
    """Exactly one newest row per raw table and checkout, with its rate."""
    df = latest_row(_rows(checkout_feed, CHECKOUTS, cfg, cutoff), ["source_table", "id"])
    df = attach_exchange_rate(df, rates, F.col("updated_at"), F.col("currency"), one_match=True)
    return finish(df, cfg, _typed(CHECKOUT_COLUMNS, cfg), rate=True)


BALANCE_COLUMNS = [
    ("id", "i"), ("type", "r"), ("test", "r"), ("payout_id", "i"), ("payout_status", "r"),
    ("currency", "r"), ("amount", "m"), ("fee", "m"), ("net", "m"), ("source_id", "i"),
    ("source_type", "r"), ("processed_at", "t"), ("source_order_id", "i"),
    ("source_order_transaction_id", "i"),
]


def build_balance_transactions(balance_feed: DataFrame, rates: RateTable | None,
                               cfg: StageConfig, cutoff: int | None = None) -> DataFrame:
    """Balance movements (charges, refunds, adjustments) of the newest version."""
    df = latest_version(_rows(balance_feed, BALANCE_TRANSACTIONS, cfg, cutoff), ["source_table", "id"])
    df = attach_exchange_rate(df, rates, F.col("processed_at"), F.col("currency"))
    return finish(df, cfg, _typed(BALANCE_COLUMNS, cfg), rate=True)


CUSTOMER_COLUMNS = [
    ("email", "r"), ("accepts_marketing", "r"), ("created_at", "t"), ("updated_at", "t"),
    ("first_name", "r"), ("last_name", "r"), ("orders_count", "r"), ("state", "r"),
    ("total_spent", "m"), ("verified_email", "r"), ("tax_exempt", "r"), ("tags", "r"),
    ("currency", "r"), ("phone", "r"),
]
CUSTOMER_ADDRESS_FIELDS = ["first_name", "last_name", "address1", "city", "province", "country",
                           "zip", "phone", "country_code", "province_code"]


def build_customers(customer_feed: DataFrame, rates: RateTable | None, cfg: StageConfig,
                    cutoff: int | None = None) -> DataFrame:
    """Newest version of each customer with the default address flattened into columns."""
    df = latest_version(_rows(customer_feed, CUSTOMERS, cfg, cutoff), ["source_table", "id"])
    df = unnest_outer(df, "default_address", "da")
    df = attach_exchange_rate(df, rates, F.col("updated_at"), F.col("currency"))
    payload = ([with_sentinel(F.col("id"), "n/a").alias("customers_id")]
               + _typed(CUSTOMER_COLUMNS, cfg)
               + [F.col("da.id").cast("decimal(38,9)").alias("default_address_id"),
                  F.col("da.customer_id").cast("decimal(38,9)").alias("default_address_customer_id")]
               + [F.col(f"da.{n}").cast("string").alias(f"default_address_{n}")
                  for n in CUSTOMER_ADDRESS_FIELDS]
               + [F.col("da.default").cast("boolean").alias("default_address_default"),
                  F.col("last_order_id"), F.col("note")])
    return finish(df, cfg, payload, rate=True)


DISPUTE_COLUMNS = [
    ("id", "i"), ("order_id", "i"), ("type", "r"), ("amount", "r"), ("currency", "r"),
    ("reason", "r"), ("network_reason_code", "r"), ("status", "r"), ("evidence_due_by", "t"),
    ("evidence_sent_on", "t"), ("finalized_on", "t"), ("initiated_at", "t"),
]


def build_disputes(dispute_feed: DataFrame, rates: RateTable | None, cfg: StageConfig,
                   cutoff: int | None = None) -> DataFrame:
    """Newest version of each dispute, with the rate of the day it was finalized (an
    open dispute gets rate 1)."""
    df = latest_version(_rows(dispute_feed, DISPUTES, cfg, cutoff), ["source_table", "id"])
    df = attach_exchange_rate(df, rates, F.col("finalized_on"), F.col("currency"))
    return finish(df, cfg, _typed(DISPUTE_COLUMNS, cfg), rate=True)


EVENT_COLUMNS = [
    ("id", "i"), ("fulfillment_id", "i"), ("status", "r"), ("happened_at", "t"), ("shop_id", "r"),
    ("created_at", "t"), ("updated_at", "t"), ("order_id", "i"), ("admin_graphql_api_id", "r"),
    ("message", "r"), ("country", "r"), ("estimated_delivery_at", "t"), ("city", "r"),
    ("province", "r"), ("zip", "r"), ("latitude", "r"), ("longitude", "r"), ("address1", "r"),
]


def build_fulfillment_events(event_feed: DataFrame, rates: RateTable | None, cfg: StageConfig,
                             cutoff: int | None = None) -> DataFrame:
    """Newest version of each shipment tracking event; status passes through as stored."""
    df = latest_version(_rows(event_feed, FULFILLMENT_EVENTS, cfg, cutoff), ["source_table", "id"])
    return finish(df, cfg, _typed(EVENT_COLUMNS, cfg), rate=False)


INVENTORY_LEVEL_COLUMNS = [("inventory_item_id", "i"), ("location_id", "i")]


def build_inventory_levels(level_feed: DataFrame, rates: RateTable | None, cfg: StageConfig,
                           cutoff: int | None = None) -> DataFrame:
    """Stock levels of each item's earliest loaded batch (smallest runtime, then greatest
    batch id), ranked per item and not per location, so that the table keeps the stock
    picture of the first load of each item: an item's
    locations missing from that batch are missing here."""
    df = earliest_version(_rows(level_feed, INVENTORY_LEVELS, cfg, cutoff),
                          ["source_table", "inventory_item_id"])
    payload = _typed(INVENTORY_LEVEL_COLUMNS, cfg) + [
        F.col("available").alias("inventory_levels_available"),
        shift_time("updated_at", cfg).alias("updated_at"),
        F.col("admin_graphql_api_id"),
    ]
    return finish(df, cfg, payload, rate=False)


LOCATION_COLUMNS = [
    ("id", "i"), ("name", "r"), ("address1", "r"), ("city", "r"), ("zip", "r"), ("province", "r"),
    ("country", "r"), ("created_at", "t"), ("updated_at", "t"), ("country_code", "r"),
    ("province_code", "r"), ("legacy", "r"), ("active", "r"), ("phone", "r"),
]


def build_locations(location_feed: DataFrame, rates: RateTable | None, cfg: StageConfig,
                    cutoff: int | None = None) -> DataFrame:
    """Newest version of each stock location."""
    df = latest_version(_rows(location_feed, LOCATIONS, cfg, cutoff), ["source_table", "id"])
    return finish(df, cfg, _typed(LOCATION_COLUMNS, cfg), rate=False)


PRODUCT_COLUMNS = [
    ("id", "i"), ("title", "r"), ("body_html", "r"), ("vendor", "r"), ("product_type", "r"),
    ("created_at", "t"), ("handle", "r"), ("updated_at", "t"), ("published_at", "t"),
    ("published_scope", "r"), ("tags", "r"), ("admin_graphql_api_id", "r"),
]
VARIANT_COLUMNS = [
    ("title", "r"), ("price", "m"), ("sku", "s"), ("position", "r"), ("inventory_policy", "r"),
    ("fulfillment_service", "r"), ("inventory_management", "r"), ("option1", "r"),
    ("created_at", "t"), ("updated_at", "t"), ("taxable", "r"), ("barcode", "r"), ("grams", "r"),
    ("image_id", "r"), ("weight", "r"), ("weight_unit", "r"), ("inventory_item_id", "r"),
    ("inventory_quantity", "r"), ("old_inventory_quantity", "r"),
]


def build_products(product_feed: DataFrame, rates: RateTable | None, cfg: StageConfig,
                   cutoff: int | None = None) -> DataFrame:
    """Newest version of each product, one row per variant."""
    df = latest_version(_rows(product_feed, PRODUCTS, cfg, cutoff), ["source_table", "id"])
    df = unnest_outer(df, "variants", "v")
    variant = [id_text(F.col("v.id")).alias("variant_id"),
               with_sentinel(F.col("v.product_id"), "N/A").alias("variants_product_id")]
    for name, kind in VARIANT_COLUMNS:
        c = F.col(f"v.{name}")
        if kind == "s":
            c = with_sentinel(c, "N/A")
        elif kind == "m":
            c = money(c)
        elif kind == "t":
            c = shift_time(c, cfg)
        variant.append(c.alias(f"variants_{name}"))
    payload = (_typed(PRODUCT_COLUMNS, cfg) + variant
               + [F.col("template_suffix"), F.col("status")])
    return finish(df, cfg, payload, rate=False)


TRANSACTION_COLUMNS = [
    ("id", "i"), ("order_id", "i"), ("kind", "r"), ("gateway", "r"), ("status", "r"),
    ("created_at", "t"), ("test", "r"), ("authorization", "r"), ("parent_id", "r"),
    ("processed_at", "t"), ("source_name", "r"), ("amount", "m"), ("currency", "r"),
    ("payment_id", "r"), ("admin_graphql_api_id", "r"), ("message", "r"), ("error_code", "r"),
    ("user_id", "i"), ("location_id", "i"), ("device_id", "i"),
]


def build_transactions(transaction_feed: DataFrame, rates: RateTable | None, cfg: StageConfig,
                       cutoff: int | None = None) -> DataFrame:
    """Exactly one newest row per raw table and payment transaction, with its rate."""
    df = latest_row(_rows(transaction_feed, TRANSACTIONS, cfg, cutoff), ["source_table", "id"])
    df = attach_exchange_rate(df, rates, F.col("processed_at"), F.col("currency"), one_match=True)
    return finish(df, cfg, _typed(TRANSACTION_COLUMNS, cfg), rate=True)
