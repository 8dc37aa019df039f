"""Order entity tables.

All of them start from the orders feed: the newest version of each raw order (all rows of
the greatest batch runtime, per raw table and order id) is flattened into one of the
order's child collections, tagged with the daily exchange rate of its creation date and
projected to typed columns.  Ranking runs on the nested rows, before flattening, so the
version shuffle moves one row per order version rather than one per child.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstage.config import StageConfig
from shopstage.functions.columns import id_text, money, shift_time, with_sentinel
from shopstage.operators.flatten import flatten_money_set, unnest_outer
from shopstage.operators.rates import RATE, RATE_CODE, RateTable, attach_exchange_rate
from shopstage.operators.versions import latest_version, sequence_children
from shopstage.plans.common import fields, finish
from shopstage.sources.feeds import BATCH_ID, ORDERS, incremental_scan, select_feed
from shopstage.sources.schemas import conform

# Order header columns in output order, with how each is typed: m = money text to
# decimal, i = id to text, t = timestamp (shifted by the table's offset), r = raw.
HEADER = [
    ("admin_graphql_api_id", "r"), ("browser_ip", "r"), ("buyer_accepts_marketing", "r"),
    ("cart_token", "r"), ("checkout_id", "i"), ("confirmed", "r"), ("contact_email", "r"),
    ("created_at", "t"), ("currency", "r"), ("current_total_price", "m"), ("email", "r"),
    ("financial_status", "r"), ("gateway", "r"), ("landing_site", "r"), ("name", "r"),
    ("number", "r"), ("order_number", "r"), ("phone", "r"), ("presentment_currency", "r"),
    ("processed_at", "t"), ("referring_site", "r"), ("source_name", "r"), ("subtotal_price", "m"),
    ("tags", "r"), ("taxes_included", "r"), ("test", "r"), ("token", "r"),
    ("total_discounts", "m"), ("total_line_items_price", "m"), ("total_price", "m"),
    ("total_tax", "m"), ("total_weight", "r"), ("updated_at", "t"), ("customer_locale", "r"),
    ("note", "r"), ("closed_at", "t"), ("fulfillment_status", "r"), ("location_id", "i"),
    ("cancel_reason", "r"), ("cancelled_at", "t"), ("user_id", "i"),
]


def order_header(
    cfg: StageConfig,
    *,
    id_name: str = "order_id",
    id_as_text: bool = True,
    id_sentinel: str | None = None,
    email_sentinel: str | None = None,
    money_as_text: bool = False,
    unshifted: tuple[str, ...] = (),
    renames: dict[str, str] | None = None,
    sources: dict[str, str] | None = None,
) -> list[Column]:
    """Typed order header columns.  ``sources`` reads an output column from another raw
    column (kept where a table is documented to do so); ``renames`` renames outputs."""
    renames = renames or {}
    sources = sources or {}
    oid = F.col("id")
    if id_as_text:
        oid = with_sentinel(oid, id_sentinel) if id_sentinel is not None else id_text(oid)
    cols = [oid.alias(id_name)]
    for name, kind in HEADER:
        c = F.col(sources.get(name, name))
        if kind == "m" and not money_as_text:
            c = money(c)
        elif kind == "i":
            c = id_text(c)
        elif kind == "t" and name not in unshifted:
            c = shift_time(c, cfg)
        if name == "email" and email_sentinel is not None:
            c = with_sentinel(c, email_sentinel)
        cols.append(c.alias(renames.get(name, name)))
    return cols


def current_order_versions(order_feed: DataFrame, cfg: StageConfig, cutoff: int | None = None) -> DataFrame:
    """Orders-feed rows of each raw order's newest runtime (ties and repeats kept)."""
    df = incremental_scan(select_feed(order_feed, ORDERS, cfg.platform), cutoff)
    return latest_version(df, ["source_table", "id"])


def _orders_rows(order_feed: DataFrame, cfg: StageConfig, cutoff: int | None) -> DataFrame:
    return incremental_scan(select_feed(order_feed, ORDERS, cfg.platform), cutoff)


def _rate(df: DataFrame, rates: RateTable | None) -> DataFrame:
    return attach_exchange_rate(df, rates, F.col("created_at"), F.col("currency"))


ADDRESS_FIELDS = ["first_name", "address1", "phone", "city", "zip", "province", "country",
                  "last_name", "address2", "latitude", "longitude", "name", "country_code",
                  "province_code", "company"]

LINE_FIELDS = [
    ("id", "i"), ("admin_graphql_api_id", "r"), ("fulfillable_quantity", "r"),
    ("fulfillment_service", "r"), ("gift_card", "r"), ("grams", "r"), ("name", "r"),
    ("price", "m"), ("product_exists", "r"), ("product_id", "i"), ("quantity", "r"),
    ("requires_shipping", "r"), ("sku", "r"), ("taxable", "r"), ("title", "r"),
    ("total_discount", "m"), ("variant_id", "i"), ("variant_inventory_management", "r"),
    ("variant_title", "r"), ("pre_tax_price", "m"), ("vendor", "r"), ("fulfillment_status", "r"),
]


def _typed(struct: str, spec, prefix: str) -> list[Column]:
    out = []
    for name, kind in spec:
        c = F.col(f"{struct}.{name}")
        if kind == "m":
            c = money(c)
        elif kind == "i":
            c = id_text(c)
        out.append(c.alias(f"{prefix}_{name}"))
    return out


def build_orders(order_feed: DataFrame, rates: RateTable | None, cfg: StageConfig,
                 cutoff: int | None = None) -> DataFrame:
    """One row per current order version and discount code (an order without codes keeps
    one row); ``order_id`` is the raw numeric id."""
    df = unnest_outer(current_order_versions(order_feed, cfg, cutoff), "discount_codes", "dc")
    df = _rate(df, rates)
    payload = order_header(cfg, id_as_text=False) + [
        F.col("dc.code").cast("string").alias("discount_code"),
        F.col("dc.amount").cast("string").alias("discount_amount"),
        F.col("dc.type").cast("string").alias("discount_type"),
    ]
    return finish(df, cfg, payload, rate=True)


def build_order_addresses(order_feed: DataFrame, rates: RateTable | None, cfg: StageConfig,
                          cutoff: int | None = None) -> DataFrame:
    """Current order versions with the billing and shipping address as columns."""
    df = current_order_versions(order_feed, cfg, cutoff)
    df = unnest_outer(df, "billing_address", "ba")
    df = unnest_outer(df, "shipping_address", "sa")
    df = _rate(df, rates)
    payload = (order_header(cfg, id_sentinel="", email_sentinel="N/A",
                            renames={"total_line_items_price": "total_line_items"})
               + fields("ba", ADDRESS_FIELDS, "billing_address")
               + fields("sa", ADDRESS_FIELDS, "shipping_address"))
    return finish(df, cfg, payload, rate=True)


CUSTOMER_FIELDS = ["id", "email", "created_at", "updated_at", "first_name", "last_name",
                   "orders_count", "state", "total_spent", "tags"]
DEFAULT_ADDRESS_FIELDS = ["id", "customer_id", "city", "country", "zip", "default"]


def build_order_customers(order_feed: DataFrame, rates: RateTable | None, cfg: StageConfig,
                          cutoff: int | None = None) -> DataFrame:
    """Orders with their customer and the customer's default address.

    Versions are ranked per raw table, order and customer after flattening, so a
    customer missing from the newest order version survives from an older one.
    """
    df = _orders_rows(order_feed, cfg, cutoff)
    df = unnest_outer(df, "customer", "cu")
    df = unnest_outer(df, "cu.default_address", "da")
    df = latest_version(df, ["source_table", "id", F.col("cu.id")])
    df = _rate(df, rates)
    payload = (order_header(cfg, id_sentinel="N/A", email_sentinel="N/A")
               + fields("cu", CUSTOMER_FIELDS, "customer", {"id": id_text})
               + fields("da", DEFAULT_ADDRESS_FIELDS, "default_address"))
    return finish(df, cfg, payload, rate=True)


def build_order_discount_allocations(order_feed: DataFrame, rates: RateTable | None,
                                     cfg: StageConfig, cutoff: int | None = None) -> DataFrame:
    """One row per current order version, line and allocated discount, with the
    allocation's amount in shop and presentment currency."""
    df = current_order_versions(order_feed, cfg, cutoff)
    df = unnest_outer(df, "line_items", "li", ["id", "discount_allocations"])
    df = unnest_outer(df, "li.discount_allocations", "da")
    df = flatten_money_set(df, "da.amount_set", "amount_set")
    df = _rate(df, rates)
    payload = order_header(cfg, id_name="id", id_sentinel="N/A", email_sentinel="N/A") + [
        id_text(F.col("li.id")).alias("line_items_id"),
        money(F.col("da.amount")).alias("discount_allocations_amount"),
        F.col("da.discount_application_index").alias("discount_application_index"),
        money(F.col("amount_set_shop.amount")).alias("amount_set_shop_money_amount"),
        F.col("amount_set_shop.currency_code").alias("amount_set_shop_money_currency_code"),
        money(F.col("amount_set_presentment.amount")).alias("amount_set_presentment_money_amount"),
        F.col("amount_set_presentment.currency_code").alias("amount_set_presentment_money_currency_code"),
    ]
    return finish(df, cfg, payload, rate=True)


DISCOUNT_APPLICATION_FIELDS = ["target_type", "type", "value", "value_type", "allocation_method",
                               "target_selection", "code", "title", "description"]


def _sequenced(df: DataFrame, cfg: StageConfig, payload: list[Column], key: str,
               order: list[str]) -> DataFrame:
    out = finish(df, cfg, payload, rate=True)
    order_cols = [F.col(c).asc_nulls_first() for c in order] + [
        F.col(RATE_CODE).asc_nulls_first(), F.col(RATE).asc_nulls_first(),
        F.col(BATCH_ID).asc_nulls_first()]
    return sequence_children(out, ["brand", "store", key], order_cols)


def build_order_discount_applications(order_feed: DataFrame, rates: RateTable | None,
                                      cfg: StageConfig, cutoff: int | None = None) -> DataFrame:
    """The discounts applied to each current order version, numbered 1..n per order in
    ``_seq_id``.  ``cancelled_at`` is read from ``closed_at``, the layout downstream
    consumers of this table expect."""
    df = current_order_versions(order_feed, cfg, cutoff)
    df = unnest_outer(df, "discount_applications", "dap")
    df = _rate(df, rates)
    payload = (order_header(cfg, sources={"cancelled_at": "closed_at"})
               + fields("dap", DISCOUNT_APPLICATION_FIELDS, "discount_applications"))
    order = [f"discount_applications_{n}" for n in DISCOUNT_APPLICATION_FIELDS]
    return _sequenced(df, cfg, payload, "order_id", order)


FULFILLMENT_FIELDS = [("id", "i"), ("created_at", "t"), ("updated_at", "t"), ("location_id", "i"),
                      ("name", "r"), ("status", "r"), ("tracking_company", "r"),
                      ("tracking_number", "r"), ("shipment_status", "r")]
FULFILLED_LINE_FIELDS = [("id", "i"), ("variant_id", "i"), ("sku", "r"), ("quantity", "r"),
                         ("price", "m")]


def build_order_fulfillments(order_feed: DataFrame, rates: RateTable | None, cfg: StageConfig,
                             cutoff: int | None = None) -> DataFrame:
    """Current order versions × fulfillment × receipt × fulfilled line."""
    df = current_order_versions(order_feed, cfg, cutoff)
    df = unnest_outer(df, "fulfillments", "fu")
    df = unnest_outer(df, "fu.receipt", "rc")
    df = unnest_outer(df, "fu.line_items", "fl")
    df = _rate(df, rates)
    ful = []
    for name, kind in FULFILLMENT_FIELDS:
        c = F.col(f"fu.{name}")
        c = id_text(c) if kind == "i" else shift_time(c, cfg) if kind == "t" else c
        if name == "id":
            c = with_sentinel(F.col("fu.id"), "N/A")
        ful.append(c.alias(f"fulfillments_{name}"))
    payload = (order_header(cfg) + ful
               + [id_text(F.col("fu.order_id")).alias("fulfillments_orders_id")]
               + fields("rc", ["testcase", "authorization", "gift_cards"], "receipt")
               + _typed("fl", FULFILLED_LINE_FIELDS, "line_items"))
    return finish(df, cfg, payload, rate=True)


def build_order_line_items(order_feed: DataFrame, rates: RateTable | None, cfg: StageConfig,
                           cutoff: int | None = None) -> DataFrame:
    """One row per line of each current order version, with both addresses."""
    df = current_order_versions(order_feed, cfg, cutoff)
    df = unnest_outer(df, "billing_address", "ba")
    df = unnest_outer(df, "shipping_address", "sa")
    df = unnest_outer(df, "line_items", "li", [name for name, _ in LINE_FIELDS])
    df = _rate(df, rates)
    payload = (order_header(cfg, id_sentinel="N/A", email_sentinel="N/A")
               + fields("ba", ADDRESS_FIELDS, "billing_address")
               + _typed("li", LINE_FIELDS, "line_items")
               + fields("sa", ADDRESS_FIELDS, "shipping_address"))
    return finish(df, cfg, payload, rate=True)


def build_order_line_taxes(order_feed: DataFrame, rates: RateTable | None, cfg: StageConfig,
                           cutoff: int | None = None) -> DataFrame:
    """One row per tax line of each order line of the current order versions, numbered
    1..n per brand, store and order in ``_seq_id``."""
    df = current_order_versions(order_feed, cfg, cutoff)
    df = unnest_outer(df, "line_items", "li", ["id", "tax_lines"])
    df = unnest_outer(df, "li.tax_lines", "tl")
    df = _rate(df, rates)
    payload = order_header(cfg, id_sentinel="N/A", email_sentinel="N/A") + [
        id_text(F.col("li.id")).alias("line_items_id"),
        F.col("tl.title").alias("tax_lines_title"),
        money(F.col("tl.price")).alias("tax_lines_price"),
        F.col("tl.rate").cast("decimal(38,9)").alias("tax_lines_rate"),
        F.col("tl.channel_liable").alias("tax_lines_channel_liable"),
    ]
    order = ["line_items_id", "tax_lines_title", "tax_lines_price", "tax_lines_rate",
             "tax_lines_channel_liable"]
    return _sequenced(df, cfg, payload, "order_id", order)


def build_order_note_attributes(order_feed: DataFrame, rates: RateTable | None,
                                cfg: StageConfig, cutoff: int | None = None) -> DataFrame:
    """Order note attributes: per raw table, order and attribute name the newest version's
    rows stay, so an attribute dropped from the newest version survives from an older
    one.  One row per discount code × attribute; money columns stay as text."""
    df = _orders_rows(order_feed, cfg, cutoff)
    df = unnest_outer(df, "discount_codes", "dc")
    df = unnest_outer(df, "note_attributes", "na")
    df = latest_version(df, ["source_table", "id", F.col("na.name")])
    df = _rate(df, rates)
    payload = order_header(cfg, money_as_text=True,
                           unshifted=("updated_at", "closed_at", "cancelled_at")) + [
        F.col("dc.code").alias("discount_code"),
        F.col("dc.amount").alias("discount_amount"),
        F.col("dc.type").alias("discount_type"),
        F.col("na.name").alias("note_attributes_name"),
        F.col("na.value").alias("note_attributes_value"),
    ]
    return finish(df, cfg, payload, rate=True)


SHIPPING_FIELDS = [("code", "r"), ("discounted_price", "m"), ("price", "m"), ("source", "r"),
                   ("title", "r"), ("carrier_identifier", "r")]


def build_order_shipping_lines(order_feed: DataFrame, rates: RateTable | None, cfg: StageConfig,
                               cutoff: int | None = None) -> DataFrame:
    """Current order versions × discount code × shipping line."""
    df = current_order_versions(order_feed, cfg, cutoff)
    df = unnest_outer(df, "discount_codes", "dc")
    df = unnest_outer(df, "shipping_lines", "sl", ["id", *(name for name, _ in SHIPPING_FIELDS)])
    df = _rate(df, rates)
    payload = order_header(cfg) + [
        F.col("dc.code").alias("discount_code"),
        F.col("dc.amount").alias("discount_amount"),
        F.col("dc.type").alias("discount_type"),
        with_sentinel(F.col("sl.id"), "N/A").alias("shipping_lines_id"),
    ] + _typed("sl", SHIPPING_FIELDS, "shipping_lines")
    return finish(df, cfg, payload, rate=True)


def build_order_line_items_from_json(order_feed_json: DataFrame, rates: RateTable | None,
                                     cfg: StageConfig, cutoff: int | None = None) -> DataFrame:
    """Order lines staged from the JSON-text encoding of the orders feed: the nested
    columns are decoded to their native types, then staged exactly as natively."""
    return build_order_line_items(conform(order_feed_json, ORDERS.table), rates, cfg, cutoff)
