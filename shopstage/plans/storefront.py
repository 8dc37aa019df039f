"""Entity tables of the store-configuration, catalog and finance feeds.

These tables are flat or flatten one to four one-to-one children; each is a version rule,
an optional rate join and a typed projection, so they are declared as specs and built by
one function.  Column kinds: ``s`` id as text, ``n`` money text as decimal, ``t`` time
shifted by the raw table's offset, ``d`` date, ``i`` integer, ``r`` raw; ``?X`` replaces
NULL with the marker X.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstage.config import StageConfig
from shopstage.functions.columns import id_text, money, shift_time, with_sentinel
from shopstage.operators.flatten import unnest_outer
from shopstage.operators.rates import RateTable, attach_exchange_rate
from shopstage.operators.versions import earliest_version, latest_row, latest_version
from shopstage.plans.common import finish
from shopstage.sources import feeds
from shopstage.sources.feeds import FeedSpec, incremental_scan, select_feed


@dataclass(frozen=True)
class FlatSpec:
    """``columns``: (output name, source column, kind).  ``children``: arrays unnested
    outer, in order, as (array column, alias).  ``version``: 'latest' (all rows of the
    newest runtime), 'latest_row' (one row), 'earliest' (oldest runtime); ranked per raw
    table and ``version_keys`` (before unnesting unless ``rank_after_flatten``)."""

    feed: FeedSpec
    columns: Sequence[tuple[str, str, str]]
    version: str = "latest"
    version_keys: Sequence[str] = ("id",)
    children: Sequence[tuple[str, str]] = ()
    rank_after_flatten: bool = False
    rate: tuple[str, str] | None = None
    tie_breakers: Sequence[str] = field(default_factory=tuple)


def _typed(name: str, source: str, kind: str, cfg: StageConfig) -> Column:
    c = F.col(source)
    sentinel = None
    if "?" in kind:
        kind, sentinel = kind.split("?", 1)
    if kind == "s":
        c = id_text(c)
    elif kind == "n":
        c = money(c)
    elif kind == "t":
        c = shift_time(c, cfg)
    elif kind == "d":
        c = F.to_date(c)
    elif kind == "i":
        c = c.cast("bigint")
    if sentinel is not None:
        c = with_sentinel(c, sentinel)
    return c.alias(name)


def build_flat(spec: FlatSpec, feed: DataFrame, rates: RateTable | None, cfg: StageConfig,
               cutoff: int | None = None) -> DataFrame:
    df = incremental_scan(select_feed(feed, spec.feed, cfg.platform), cutoff)
    keys = ["source_table", *[F.col(k) for k in spec.version_keys]]

    def rank(frame: DataFrame) -> DataFrame:
        if spec.version == "latest":
            return latest_version(frame, keys)
        if spec.version == "earliest":
            return earliest_version(frame, keys)
        return latest_row(frame, keys, [F.col(c).asc_nulls_first() for c in spec.tie_breakers])

    if not spec.rank_after_flatten:
        df = rank(df)
    for array, alias in spec.children:
        df = unnest_outer(df, array, alias)
    if spec.rank_after_flatten:
        df = rank(df)
    if spec.rate:
        df = attach_exchange_rate(df, rates, F.col(spec.rate[0]), F.col(spec.rate[1]),
                                  one_match=spec.version == "latest_row")
    payload = [_typed(n, src, k, cfg) for n, src, k in spec.columns]
    return finish(df, cfg, payload, rate=spec.rate is not None)


def _same(kinds: str) -> list[tuple[str, str, str]]:
    """'name:kind name2 ...' to (name, name, kind) triples (kind defaults to raw)."""
    out = []
    for item in kinds.split():
        name, _, kind = item.partition(":")
        out.append((name, name, kind or "r"))
    return out


def _child(alias: str, prefix: str, kinds: str) -> list[tuple[str, str, str]]:
    return [(f"{prefix}_{n}", f"{alias}.{n}", k) for n, _, k in _same(kinds)]


SPECS: dict[str, FlatSpec] = {
    "carrier_services": FlatSpec(feeds.CARRIER_SERVICES, _same(
        "id:s name active service_discovery carrier_service_type admin_graphql_api_id")),
    "collects": FlatSpec(feeds.COLLECTS, _same(
        "id:s collection_id:s product_id:s position sort_value created_at:t updated_at:t")),
    "countries": FlatSpec(
        feeds.COUNTRIES, _same("id:s name code tax_name tax") + _child(
            "pv", "provinces", "id:s country_id:s name:s code:s shipping_zone_id:s tax:s "
                               "tax_percentage:s tax_name:s"),
        version_keys=("id", "pv.id"), children=(("provinces", "pv"),), rank_after_flatten=True),
    "custom_collections": FlatSpec(feeds.CUSTOM_COLLECTIONS, _same(
        "id:s handle title updated_at:t body_html published_at sort_order published_scope "
        "admin_graphql_api_id:s template_suffix")),
    "customer_addresses": FlatSpec(feeds.CUSTOMER_ADDRESSES, _same(
        "id:s customer_id:s address1 address2 city province country zip phone name province_code "
        "country_code country_name default first_name last_name company"), version="earliest"),
    "store_events": FlatSpec(feeds.STORE_EVENTS, _same(
        "id:s subject_id:s created_at:t subject_type verb arguments message author description path")),
    "fulfillment_orders": FlatSpec(
        feeds.FULFILLMENT_ORDERS,
        _same("id:s shop_id:s order_id:s assigned_location_id:s request_status status supported_actions")
        + _child("de", "destination", "id:s address1 address2 city country email first_name last_name "
                                      "phone province zip company")
        + _child("li", "line_items", "id:s?N/A shop_id:s fulfillment_order_id:s quantity:i "
                                     "line_item_id:s inventory_item_id:s fulfillable_quantity:i variant_id:s")
        + _same("fulfillment_service_handle")
        + [("country_code", "al.country_code", "r")]
        + _child("al", "assigned_location", "location_id:s name address1 address2 city phone province zip")
        + _child("dm", "delivery_method", "id:s method_type")
        + _same("fulfill_at:t created_at:t updated_at:t"),
        version="latest_row", children=(("destination", "de"), ("line_items", "li"),
                                        ("assigned_location", "al"), ("delivery_method", "dm")),
        rank_after_flatten=True, tie_breakers=("li.id", "li.line_item_id")),
    "gift_cards": FlatSpec(feeds.GIFT_CARDS, _same(
        "id:s balance created_at:t updated_at:t currency initial_value disabled_at:t line_item_id:s "
        "api_client_id:s user_id:s customer_id:s note template_suffix")
        + [("expires_on", "updated_at", "t")] + _same("last_characters order_id:s")),
    "inventory_items": FlatSpec(feeds.INVENTORY_ITEMS, _same(
        "id:s sku created_at:t updated_at:t requires_shipping cost:n tracked admin_graphql_api_id "
        "locationId inventory_item_id country_code_of_origin"), version="latest_row"),
    "payouts": FlatSpec(
        feeds.PAYOUTS, _same("id:s status date:d currency amount:n") + _child(
            "sm", "summary", "adjustments_fee_amount:n adjustments_gross_amount:n charges_fee_amount:n "
                             "charges_gross_amount:n refunds_fee_amount:n refunds_gross_amount:n "
                             "reserved_funds_fee_amount:n reserved_funds_gross_amount:n "
                             "retried_payouts_fee_amount:n retried_payouts_gross_amount:n"),
        children=(("summary", "sm"),)),
    "policies": FlatSpec(feeds.POLICIES, _same("body created_at:t updated_at:t handle title url"),
                         version_keys=("title",)),
    "price_rules": FlatSpec(feeds.PRICE_RULES, _same(
        "id:s value_type value customer_selection target_type target_selection allocation_method "
        "once_per_customer starts_at:t ends_at:t created_at:t updated_at:t title admin_graphql_api_id "
        "usage_limit entitled_collection_ids customer_segment_prerequisite_ids "
        "prerequisite_customer_ids prerequisite_collection_ids entitled_product_ids")),
    "product_metafields": FlatSpec(feeds.PRODUCT_METAFIELDS, _same(
        "id:s namespace key value description owner_id:s created_at:t updated_at:t owner_resource "
        "type admin_graphql_api_id")),
    "shop": FlatSpec(feeds.SHOP, _same(
        "id:s name email domain province country address1 zip city phone latitude longitude "
        "primary_locale address2 created_at:t updated_at:t country_code country_name currency "
        "customer_email timezone iana_timezone shop_owner money_format money_with_currency_format "
        "weight_unit province_code county_taxes plan_display_name plan_name has_discounts "
        "has_gift_cards myshopify_domain money_in_emails_format money_with_currency_in_emails_format "
        "eligible_for_payments requires_extra_payments_agreement password_enabled has_storefront "
        "finances primary_location_id cookie_consent_level visitor_tracking_consent_preference "
        "checkout_api_supported multi_location_enabled setup_required pre_launch_enabled "
        "enabled_presentment_currencies transactional_sms_disabled "
        "marketing_sms_consent_enabled_at_checkout taxes_included auto_configure_tax_inclusivity "
        "tax_shipping google_apps_domain google_apps_login_enabled")),
    "smart_collections": FlatSpec(feeds.SMART_COLLECTIONS, _same(
        "id:s handle title updated_at:t published_at:t sort_order disjunctive published_scope "
        "admin_graphql_api_id body_html template_suffix")),
    "tender_transactions": FlatSpec(feeds.TENDER_TRANSACTIONS, _same(
        "id:s order_id:s amount:n currency test processed_at:t remote_reference payment_method user_id:s"),
        rate=("processed_at", "currency")),
}


def builder(name: str):
    spec = SPECS[name]

    def build(feed: DataFrame, rates: RateTable | None, cfg: StageConfig,
              cutoff: int | None = None) -> DataFrame:
        return build_flat(spec, feed, rates, cfg, cutoff)

    build.__name__ = f"build_{name}"
    build.__doc__ = f"Stage the ``{name}`` entity table from its raw feed."
    return build
