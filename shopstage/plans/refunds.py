"""Refund entity tables.

Refund lines are flattened with their subtotal money set (shop and presentment amount),
the refunded order line and its tax lines.  Their rate is that of the presentment
currency (or the transaction currency) on the day of the refund.  Two tables rank refund
versions across all store tables, so the same refund id in two stores competes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstage.config import StageConfig
from shopstage.functions.columns import id_text, money, shift_time, with_sentinel
from shopstage.operators.flatten import flatten_money_set, unnest_outer
from shopstage.operators.rates import RATE, RATE_CODE, RateTable, attach_exchange_rate
from shopstage.operators.versions import latest_row, latest_version, sequence_children
from shopstage.plans.common import finish
from shopstage.sources.feeds import BATCH_ID, REFUNDS, incremental_scan, select_feed


def _refund_rows(refund_feed: DataFrame, cfg: StageConfig, cutoff: int | None) -> DataFrame:
    return incremental_scan(select_feed(refund_feed, REFUNDS, cfg.platform), cutoff)


def refund_header(cfg: StageConfig) -> list[Column]:
    return [
        id_text(F.col("id")).alias("refund_id"),
        id_text(F.col("order_id")).alias("order_id"),
        shift_time("created_at", cfg).alias("created_at"),
        F.col("note"),
        id_text(F.col("user_id")).alias("user_id"),
        shift_time("processed_at", cfg).alias("processed_at"),
        F.col("restock"),
        F.col("admin_graphql_api_id"),
    ]


def refund_line_columns(line_item_id_sentinel: bool) -> list[Column]:
    line_item_id = F.col("rli.line_item_id")
    return [
        with_sentinel(F.col("rli.id"), "N/A").alias("refund_line_items_id"),
        F.col("rli.quantity").alias("refund_line_items_quantity"),
        (with_sentinel(line_item_id, "N/A") if line_item_id_sentinel else id_text(line_item_id))
        .alias("refund_line_items_line_item_id"),
        id_text(F.col("rli.location_id")).alias("refund_line_items_location_id"),
        F.col("rli.restock_type").alias("refund_line_items_restock_type"),
        F.col("rli.subtotal").cast("decimal(38,9)").alias("refund_line_items_subtotal"),
        F.col("rli.total_tax").cast("decimal(38,9)").alias("refund_line_items_total_tax"),
        F.col("subtotal_set_presentment.amount").alias("subtotal_set_presentment_amount"),
        F.col("subtotal_set_presentment.currency_code").alias("subtotal_set_presentment_currency_code"),
        F.col("subtotal_set_shop.amount").alias("subtotal_set_shop_amount"),
        F.col("subtotal_set_shop.currency_code").alias("subtotal_set_shop_currency_code"),
    ]


def refunded_item_columns(variant_sentinel: bool) -> list[Column]:
    variant = F.col("li.variant_id")
    return [
        id_text(F.col("li.id")).alias("line_item_id"),
        (with_sentinel(variant, "N/A") if variant_sentinel else id_text(variant))
        .alias("line_item_variant_id"),
        F.col("li.title").alias("line_item_title"),
        F.col("li.quantity").alias("line_item_quantity"),
        F.col("li.sku").alias("line_item_sku"),
        F.col("li.variant_title").alias("line_item_variant_title"),
        id_text(F.col("li.product_id")).alias("line_item_product_id"),
        F.col("li.taxable").alias("line_item_taxable"),
        money(F.col("li.price")).alias("line_item_price"),
        money(F.col("li.total_discount")).alias("line_item_total_discount"),
        F.col("li.vendor").alias("line_item_vendor"),
    ]


# Among rows of one key and batch, prefer the refund line by its content, so that the
# choice between child elements of one version does not depend on row order.
def _line_ties() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in (
        "rli.line_item_id", "rli.quantity", "rli.subtotal", "subtotal_set_presentment.amount",
        "subtotal_set_shop.amount")]


def _flatten_lines(df: DataFrame) -> DataFrame:
    df = unnest_outer(df, "refund_line_items", "rli")
    return flatten_money_set(df, "rli.subtotal_set", "subtotal_set")


def _presentment_rate(df: DataFrame, rates: RateTable | None, cfg: StageConfig) -> DataFrame:
    return attach_exchange_rate(df, rates, shift_time("created_at", cfg),
                                F.col("subtotal_set_presentment.currency_code"))


def build_refund_lines(refund_feed: DataFrame, rates: RateTable | None, cfg: StageConfig,
                       cutoff: int | None = None) -> DataFrame:
    """One newest row per raw table, order, refund and refund line (null ids group
    together), with shop and presentment subtotals kept as text."""
    df = _flatten_lines(_refund_rows(refund_feed, cfg, cutoff))
    df = latest_row(df, ["source_table", "order_id", "id", F.col("rli.id")], _line_ties())
    df = _presentment_rate(df, rates, cfg)
    return finish(df, cfg, refund_header(cfg) + refund_line_columns(True), rate=True)


def build_refund_line_details(refund_feed: DataFrame, rates: RateTable | None, cfg: StageConfig,
                              cutoff: int | None = None) -> DataFrame:
    """Refund lines with the refunded order line: one newest row per raw table, refund,
    refund line and refunded variant."""
    df = _flatten_lines(_refund_rows(refund_feed, cfg, cutoff))
    df = unnest_outer(df, "rli.line_item", "li")
    df = latest_row(df, ["source_table", "id", F.col("rli.id"), F.col("li.variant_id")],
                    _line_ties() + [F.col("li.id").asc_nulls_first()])
    df = _presentment_rate(df, rates, cfg)
    payload = refund_header(cfg) + refund_line_columns(True) + refunded_item_columns(True)
    return finish(df, cfg, payload, rate=True)


def _sequence_refunds(out: DataFrame, order: list[str]) -> DataFrame:
    order_cols = [F.col(c).asc_nulls_first() for c in order] + [
        F.col(RATE_CODE).asc_nulls_first(), F.col(RATE).asc_nulls_first(),
        F.col(BATCH_ID).asc_nulls_first(), F.col("brand").asc(), F.col("store").asc()]
    return sequence_children(out, ["refund_id"], order_cols)


def build_refund_line_taxes(refund_feed: DataFrame, rates: RateTable | None, cfg: StageConfig,
                            cutoff: int | None = None) -> DataFrame:
    """Tax lines of refunded order lines.  The newest refund version wins across all
    store tables; rows are numbered 1..n per refund in ``_seq_id``."""
    df = latest_version(_refund_rows(refund_feed, cfg, cutoff), ["id"])
    df = _flatten_lines(df)
    df = unnest_outer(df, "rli.line_item", "li")
    df = unnest_outer(df, "li.tax_lines", "tl")
    df = _presentment_rate(df, rates, cfg)
    payload = refund_header(cfg) + refund_line_columns(False) + refunded_item_columns(False) + [
        F.col("tl.title").alias("tax_lines_title"),
        money(F.col("tl.price")).alias("tax_lines_price"),
        F.col("tl.rate").cast("decimal(38,9)").alias("tax_lines_rate"),
        F.col("tl.channel_liable").alias("tax_lines_channel_liable"),
    ]
    out = finish(df, cfg, payload, rate=True)
    return _sequence_refunds(out, ["refund_line_items_id", "line_item_id", "line_item_variant_id",
                                   "tax_lines_title", "tax_lines_price", "tax_lines_rate",
                                   "tax_lines_channel_liable", "subtotal_set_presentment_amount",
                                   "subtotal_set_shop_amount"])


TRANSACTION_FIELDS = [("order_id", "i"), ("kind", "r"), ("gateway", "r"), ("status", "r"),
                      ("created_at", "t"), ("test", "r"), ("authorization", "r"),
                      ("parent_id", "i"), ("processed_at", "t"), ("amount", "m"),
                      ("currency", "r"), ("message", "r"), ("error_code", "r")]


def build_refund_transactions(refund_feed: DataFrame, rates: RateTable | None, cfg: StageConfig,
                              cutoff: int | None = None) -> DataFrame:
    """Payment transactions of each refund.  The newest refund version wins across all
    store tables; a refund without transactions keeps one row with id 'N/A'."""
    df = latest_version(_refund_rows(refund_feed, cfg, cutoff), ["id"])
    df = unnest_outer(df, "transactions", "tx")
    df = attach_exchange_rate(df, rates, shift_time("created_at", cfg), F.col("tx.currency"))
    tx = [with_sentinel(F.col("tx.id"), "N/A").alias("transactions_id")]
    for name, kind in TRANSACTION_FIELDS:
        c = F.col(f"tx.{name}")
        c = id_text(c) if kind == "i" else money(c) if kind == "m" else shift_time(c, cfg) if kind == "t" else c
        tx.append(c.alias(f"transactions_{name}"))
    out = finish(df, cfg, refund_header(cfg) + tx, rate=True)
    return _sequence_refunds(out, ["transactions_id", "transactions_created_at",
                                   "transactions_amount", "transactions_kind",
                                   "transactions_status"])
