"""Raw feed access.

A feed file is the union of the loader's raw tables for one kind of record; each row
carries the raw table's name in ``source_table`` (``<brand>_<store>_storefront_<feed>``).
A feed job reads only the raw tables whose lower-cased name matches the feed's pattern
and none of its exclusions (``%`` and ``_`` are SQL ``LIKE`` wildcards).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstage.config import StageConfig

PLATFORM = "storefront"

# Raw tables every feed job skips: analytics exports and the first API version.
COMMON_EXCLUDES = ("%googleanalytics%", "v1%")

LOADER_COLUMNS = ("_loader_user_id", "_loader_batch_runtime", "_loader_batch_id")
RUNTIME = "_loader_batch_runtime"
BATCH_ID = "_loader_batch_id"


@dataclass(frozen=True)
class FeedSpec:
    """Which input table holds a feed and which raw table names belong to it."""

    table: str
    raw_name: str
    extra_excludes: tuple[str, ...] = ()

    def pattern(self, platform: str = PLATFORM) -> str:
        return f"%{platform.lower()}%{self.raw_name}"

    def excludes(self, platform: str = PLATFORM) -> tuple[str, ...]:
        return COMMON_EXCLUDES + tuple(p.replace(PLATFORM, platform.lower()) for p in self.extra_excludes)


ORDERS = FeedSpec("order_feed", "orders", (f"%{PLATFORM}%fulfillment_orders",))
REFUNDS = FeedSpec("refund_feed", "refunds")
PRODUCTS = FeedSpec("product_feed", "products")
CUSTOMERS = FeedSpec("customer_feed", "customers")
TRANSACTIONS = FeedSpec("transaction_feed", "transactions", ("%tender%", "%balance%"))
BALANCE_TRANSACTIONS = FeedSpec("balance_transaction_feed", "balance_transactions")
DISPUTES = FeedSpec("dispute_feed", "disputes")
CHECKOUTS = FeedSpec("checkout_feed", "abandoned_checkouts")
FULFILLMENT_EVENTS = FeedSpec("fulfillment_event_feed", "fulfillment_events")
INVENTORY_LEVELS = FeedSpec("inventory_level_feed", "inventory_levels")
LOCATIONS = FeedSpec("location_feed", "locations")

CARRIER_SERVICES = FeedSpec("carrier_service_feed", "carrier_services")
COLLECTS = FeedSpec("collect_feed", "collects")
COUNTRIES = FeedSpec("country_feed", "countries")
CUSTOM_COLLECTIONS = FeedSpec("custom_collection_feed", "custom_collections")
CUSTOMER_ADDRESSES = FeedSpec("customer_address_feed", "customer_address")
# The store-event pattern also matches tracking-event tables, which hold other columns.
STORE_EVENTS = FeedSpec("store_event_feed", "events", (f"%{PLATFORM}%fulfillment_events",))
FULFILLMENT_ORDERS = FeedSpec("fulfillment_order_feed", "fulfillment_orders%")
GIFT_CARDS = FeedSpec("gift_card_feed", "gift_cards")
INVENTORY_ITEMS = FeedSpec("inventory_item_feed", "inventory_items")
PAYOUTS = FeedSpec("payout_feed", "payouts")
POLICIES = FeedSpec("policy_feed", "policies")
PRICE_RULES = FeedSpec("price_rule_feed", "price_rules")
PRODUCT_METAFIELDS = FeedSpec("product_metafield_feed", "product_metafields")
SHOP = FeedSpec("shop_feed", "shop")
SMART_COLLECTIONS = FeedSpec("smart_collection_feed", "smart_collections")
TENDER_TRANSACTIONS = FeedSpec("tender_transaction_feed", "tender_transactions")

ALL_FEEDS = (
    ORDERS,
    REFUNDS,
    PRODUCTS,
    CUSTOMERS,
    TRANSACTIONS,
    BALANCE_TRANSACTIONS,
    DISPUTES,
    CHECKOUTS,
    FULFILLMENT_EVENTS,
    INVENTORY_LEVELS,
    LOCATIONS,
)

RATES_TABLE = "exchange_rates"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def feed_filter(spec: FeedSpec, column: str = "source_table", platform: str = PLATFORM) -> Column:
    """Predicate selecting the raw tables of ``spec`` by name."""
    name = F.lower(F.col(column))
    cond = name.like(spec.pattern(platform))
    for pattern in spec.excludes(platform):
        cond = cond & ~name.like(pattern)
    return cond


def normalize_load_metadata(df: DataFrame) -> DataFrame:
    """Accept the loader columns with or without the leading underscore."""
    renames = {c[1:]: c for c in LOADER_COLUMNS if c not in df.columns and c[1:] in df.columns}
    return df.withColumnsRenamed(renames) if renames else df


def select_feed(df: DataFrame, spec: FeedSpec, platform: str = PLATFORM) -> DataFrame:
    """Rows of the raw tables that belong to ``spec``."""
    return normalize_load_metadata(df).where(feed_filter(spec, platform=platform))


def read_feed(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    return select_feed(read_table(spark, data_dir, spec.table), spec)


def incremental_scan(df: DataFrame, cutoff: int | None) -> DataFrame:
    """Keep raw rows loaded at or after ``cutoff`` (epoch ms); all rows when None."""
    if cutoff is None:
        return df
    return df.where(F.col(RUNTIME) >= F.lit(int(cutoff)))


def name_token(column: str, position: int) -> Column:
    """0-based ``_``-separated token of a table name, case kept ('' when absent)."""
    return F.split_part(F.col(column), F.lit("_"), F.lit(position + 1))


def brand_column(cfg: StageConfig, column: str = "source_table") -> Column:
    if cfg.brand_from_table_name:
        return name_token(column, cfg.brand_position)
    return F.lit(cfg.default_brand)


def store_column(cfg: StageConfig, column: str = "source_table") -> Column:
    if cfg.store_from_table_name:
        return name_token(column, cfg.store_position)
    return F.lit(cfg.default_store)


def tag_brand_store(df: DataFrame, cfg: StageConfig) -> DataFrame:
    return df.withColumns({"brand": brand_column(cfg), "store": store_column(cfg)})
