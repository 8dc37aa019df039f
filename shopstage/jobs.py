"""Runnable jobs: each reads its input tables from a folder of Parquet tables
(``<data_dir>/<table>.parquet``) and returns the resulting DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstage.config import DEFAULT_CONFIG, StageConfig
from shopstage.operators.rates import RateTable
from shopstage.plans import quality
from shopstage.plans.entities import ENTITIES
from shopstage.plans.publish import Rule, declared_rules, publish_all
from shopstage.plans.refresh import entity_table, partition_layout, refresh_entities, refresh_entity
from shopstage.plans.refresh import load_cutoff as cutoff_of
from shopstage.session import fresh_dir
from shopstage.sinks import DAY
from shopstage.sources.feeds import read_table
from shopstage.sources.schemas import conform


def build_entity(spark: SparkSession, data_dir: str, name: str,
                 cfg: StageConfig = DEFAULT_CONFIG, cutoff: int | None = None,
                 rates: RateTable | None = None) -> DataFrame:
    """Build one staged entity from the raw feeds in ``data_dir`` (``rates`` shares one
    loaded rate table between several builds)."""
    entity = ENTITIES[name]
    if entity.uses_rates and rates is None:
        rates = RateTable.load(spark, data_dir, cfg)
    return entity.build(conform(read_table(spark, data_dir, entity.feed.table), entity.feed.table),
                        rates if entity.uses_rates else None, cfg, cutoff)


def available_entities(spark: SparkSession, data_dir: str) -> list[str]:
    """Entities whose raw feed table exists in ``data_dir``."""
    present = {}
    for entity in ENTITIES.values():
        table = entity.feed.table
        if table not in present:
            try:
                read_table(spark, data_dir, table)
                present[table] = True
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                present[table] = False
    return [n for n, e in ENTITIES.items() if present[e.feed.table]]


def _entity_job(name: str):
    def job(spark: SparkSession, data_dir: str, target_dir: str | None = None, cfg: StageConfig = DEFAULT_CONFIG) -> DataFrame:
        target_dir = target_dir or fresh_dir(spark, "staged")
        refresh_entity(spark, data_dir, target_dir, name, cfg)
        return entity_table(spark, target_dir, name).read().drop(DAY)

    job.__name__ = f"build_{name}"
    job.__doc__ = f"""Load or refresh the ``{name}`` table in ``target_dir`` (a new folder when not
    given) from the raw feeds in ``data_dir`` and return what it holds."""
    return job


build_abandoned_checkouts = _entity_job("abandoned_checkouts")
build_balance_transactions = _entity_job("balance_transactions")
build_customer_addresses = _entity_job("customer_addresses")
build_customers = _entity_job("customers")
build_disputes = _entity_job("disputes")
build_fulfillment_events = _entity_job("fulfillment_events")
build_fulfillment_orders = _entity_job("fulfillment_orders")
build_gift_cards = _entity_job("gift_cards")
build_inventory_items = _entity_job("inventory_items")
build_inventory_levels = _entity_job("inventory_levels")
build_locations = _entity_job("locations")
build_orders = _entity_job("orders")
build_order_addresses = _entity_job("order_addresses")
build_order_customers = _entity_job("order_customers")
build_order_discount_allocations = _entity_job("order_discount_allocations")
build_order_discount_applications = _entity_job("order_discount_applications")
build_order_fulfillments = _entity_job("order_fulfillments")
build_order_line_items = _entity_job("order_line_items")
build_order_line_taxes = _entity_job("order_line_taxes")
build_order_note_attributes = _entity_job("order_note_attributes")
build_order_shipping_lines = _entity_job("order_shipping_lines")
build_products = _entity_job("products")
build_refund_line_taxes = _entity_job("refund_line_taxes")
build_refund_line_details = _entity_job("refund_line_details")
build_refund_lines = _entity_job("refund_lines")
build_refund_transactions = _entity_job("refund_transactions")
build_transactions = _entity_job("transactions")


# Columns the staged order lines declare not null.
ORDER_LINE_NOT_NULL = ("brand", "store", "order_id", "created_at", "email", "order_number",
                       "processed_at", "updated_at", "line_items_id", "line_items_variant_id")

# Entities and the time column whose newest value the recency check reads.
RECENCY_COLUMNS = (
    ("orders", "updated_at"), ("order_line_items", "updated_at"), ("customers", "updated_at"),
    ("products", "updated_at"), ("transactions", "created_at"),
    ("balance_transactions", "processed_at"), ("disputes", "initiated_at"),
    ("abandoned_checkouts", "updated_at"), ("fulfillment_events", "updated_at"),
    ("inventory_levels", "updated_at"), ("locations", "updated_at"),
)


def check_not_null_order_line_items(spark: SparkSession, data_dir: str,
                                    cfg: StageConfig = DEFAULT_CONFIG) -> DataFrame:
    """NULL counts of every declared not-null column of the staged order lines."""
    return quality.null_counts(build_entity(spark, data_dir, "order_line_items", cfg),
                               ORDER_LINE_NOT_NULL)


def check_accepted_values(spark: SparkSession, data_dir: str, cfg: StageConfig = DEFAULT_CONFIG,
                          brands: Sequence[str] | None = None) -> DataFrame:
    """Values outside the declared lists of tracking events and balance movements."""
    brands = tuple(brands) if brands is not None else cfg.accepted_brands
    parts = []
    rates = RateTable.load(spark, data_dir, cfg)
    for name in ("fulfillment_events", "balance_transactions"):
        rules = {**ENTITIES[name].accepted, "brand": brands}
        built = build_entity(spark, data_dir, name, cfg, rates=rates)
        parts.append(quality.accepted_value_failures(built, name, rules))
    return parts[0].unionByName(parts[1])


def check_unique_merge_keys(spark: SparkSession, data_dir: str,
                            cfg: StageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Repeated declared unique keys in the staged order tables."""
    rates = RateTable.load(spark, data_dir, cfg)
    parts = [quality.duplicate_keys(build_entity(spark, data_dir, n, cfg, rates=rates), n,
                                    ENTITIES[n].unique_key)
             for n in ("orders", "order_line_items", "order_note_attributes")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_recency(spark: SparkSession, data_dir: str, cfg: StageConfig = DEFAULT_CONFIG,
                  now: datetime = quality.DEFAULT_NOW) -> DataFrame:
    """Newest value of each staged table's recency column against ``now`` minus a day."""
    rates = RateTable.load(spark, data_dir, cfg)
    parts = [quality.newest_value(build_entity(spark, data_dir, n, cfg, rates=rates), n, c, now)
             for n, c in RECENCY_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_entity_suite(spark: SparkSession, data_dir: str, cfg: StageConfig = DEFAULT_CONFIG,
                       now: datetime = quality.DEFAULT_NOW) -> DataFrame:
    """Every declared check of every staged entity, one row per check."""
    rates = RateTable.load(spark, data_dir, cfg)
    return quality.check_suite(lambda n: build_entity(spark, data_dir, n, cfg, rates=rates),
                               available_entities(spark, data_dir), brands=cfg.accepted_brands, now=now)


def load_cutoff(spark: SparkSession, data_dir: str, cfg: StageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Incremental cutoff of the staged orders: newest runtime minus the look-back."""
    return cutoff_of(build_entity(spark, data_dir, "orders", cfg), cfg.lookback_ms)


def refresh_all_entities(spark: SparkSession, data_dir: str, target_dir: str | None = None,
                         cfg: StageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Load every entity into ``target_dir`` (a new folder in the shared checkpoint folder
    when not given) and report row counts."""
    target_dir = target_dir or fresh_dir(spark, "entities")
    return refresh_entities(spark, data_dir, target_dir, available_entities(spark, data_dir), cfg)


def partitioned_layout_order_line_items(spark: SparkSession, data_dir: str,
                                        target_dir: str | None = None,
                                        cfg: StageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the staged order lines as a day-partitioned table and report its partitions."""
    target_dir = target_dir or fresh_dir(spark, "layout")
    table = entity_table(spark, target_dir, "order_line_items")
    table.write_full(build_entity(spark, data_dir, "order_line_items", cfg))
    return partition_layout(table).select("partition_date", F.col("rows").cast("bigint"))


def column_profile(table: DataFrame, name: str, skipped: Sequence[str] = ("_last_updated", "_run_id", "_seq_id")) -> DataFrame:
    """``(entity, column_name, rows, filled, distinct_values)`` of every column but ``skipped``.

    One pass counts each value of each column, pre-aggregated by task; texts compare exactly."""
    columns = [c for c in table.columns if c not in skipped]
    values = table.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot([], columns, "column_name", "value")
    counted = values.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    found = counted.groupBy("column_name").agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
                                               F.count("value").alias("distinct_values"))
    # An empty table still has its columns.
    every = table.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    zero = F.lit(0).cast("bigint")
    return every.join(found, "column_name", "left").select(
        F.lit(name).alias("entity"), "column_name", *(F.coalesce(c, zero).alias(c) for c in ("rows", "filled", "distinct_values")))


def stage_and_profile(spark: SparkSession, data_dir: str, target_dir: str | None = None, cfg: StageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stage products, customers and refunds, and profile the columns of those tables whose rows are one per record.

    Feeds may hold nested columns as JSON text; malformed JSON fails the job."""
    target_dir = target_dir or fresh_dir(spark, "profiled")
    profiled = ("products", "customers", "refund_transactions", "refund_line_taxes")
    refresh_entities(spark, data_dir, target_dir, [*profiled, "refund_lines", "refund_line_details"], cfg)
    return reduce(DataFrame.union, [column_profile(entity_table(spark, target_dir, n).read().drop(DAY), n) for n in profiled])


#: Entities published by default, and the rule of theirs that holds no row back.
PUBLISHED = ("orders", "customers", "products", "transactions", "balance_transactions", "disputes",
             "abandoned_checkouts", "fulfillment_events", "inventory_levels", "locations")
ONLY_REPORTED = (("transactions", "user_id"),)


def publish_checked_entities(spark: SparkSession, data_dir: str, target_dir: str | None = None, cfg: StageConfig = DEFAULT_CONFIG,
                             rules: Mapping[str, Sequence[Rule]] | None = None) -> DataFrame:
    """Stage the entities that have ``rules``, publish the rows that keep them and report failures per rule."""
    rules = rules or declared_rules(PUBLISHED, ONLY_REPORTED)
    rates = RateTable.load(spark, data_dir, cfg)
    builds = {name: build_entity(spark, data_dir, name, cfg, rates=rates) for name in rules}
    return publish_all(builds, rules, target_dir or fresh_dir(spark, "published"), cfg)


def check_stored_tables(spark: SparkSession, target_dir: str, cfg: StageConfig = DEFAULT_CONFIG,
                        now: datetime = quality.DEFAULT_NOW) -> DataFrame:
    """Every declared check of the entity tables stored in ``target_dir`` (those present);
    only the checked columns of each table are read."""
    present = [n for n in ENTITIES if entity_table(spark, target_dir, n).manifest() is not None]
    return quality.check_suite(lambda n: entity_table(spark, target_dir, n).read(), present,
                               brands=cfg.accepted_brands, now=now)
