"""Spec-built entity tables on rows the tests build (made-up records)."""

import datetime as dt
import decimal

from shopstage.config import StageConfig
from shopstage.operators.rates import RateTable
from shopstage.plans.entities import ENTITIES

LOADER = "_loader_user_id string, _loader_batch_runtime bigint, _loader_batch_id bigint"
T0 = dt.datetime(2024, 3, 1, 10, 0)


def _build(spark, name, rows, ddl, rates=None):
    entity = ENTITIES[name]
    df = spark.createDataFrame(rows, f"source_table string, {LOADER}, {ddl}")
    return entity.build(df, rates, StageConfig(), None)


def test_countries_keep_a_province_dropped_by_the_newest_version(spark):
    ddl = ("id bigint, name string, code string, tax_name string, tax decimal(38,9), "
           "provinces array<struct<id: bigint, country_id: bigint, name: string, code: string, "
           "shipping_zone_id: bigint, tax: decimal(38,9), tax_percentage: decimal(38,9), tax_name: string>>")
    def prov(i, n):
        return (i, 1, n, n[:2], 7, decimal.Decimal("0.05"), decimal.Decimal("5"), "GST")

    rows = [("acme_ca_storefront_countries", "u", 1, 1, 1, "Canada", "CA", "GST", None,
             [prov(10, "Ontario"), prov(11, "Quebec")]),
            ("acme_ca_storefront_countries", "u", 2, 2, 1, "Canada", "CA", "GST", None, [prov(10, "Ontario2")]),
            ("v1_ca_storefront_countries", "u", 3, 3, 1, "Skipped", "XX", None, None, [])]
    out = _build(spark, "countries", rows, ddl)
    got = sorted((r.provinces_id, r.provinces_name, r._loader_batch_runtime) for r in out.collect())
    assert got == [("10", "Ontario2", 2), ("11", "Quebec", 1)]
    assert out.columns[:7] == ["brand", "store", "id", "name", "code", "tax_name", "tax"]


def test_fulfillment_orders_keep_one_row_and_mark_missing_line_ids(spark):
    ddl = ("id bigint, shop_id bigint, order_id bigint, assigned_location_id bigint, "
           "request_status string, status string, supported_actions string, "
           "fulfillment_service_handle string, fulfill_at timestamp_ntz, created_at timestamp_ntz, "
           "updated_at timestamp_ntz, destination array<struct<id: bigint, address1: string, "
           "address2: string, city: string, country: string, email: string, first_name: string, "
           "last_name: string, phone: string, province: string, zip: string, company: string>>, "
           "line_items array<struct<id: bigint, shop_id: bigint, fulfillment_order_id: bigint, "
           "quantity: bigint, line_item_id: bigint, inventory_item_id: bigint, "
           "fulfillable_quantity: bigint, variant_id: bigint>>, assigned_location array<struct<"
           "country_code: string, location_id: bigint, name: string, address1: string, "
           "address2: string, city: string, phone: string, province: string, zip: string>>, "
           "delivery_method array<struct<id: bigint, method_type: string>>")
    def line(i):
        return (i, 1, 5, 2, 100 + i, 200, 2, 300)

    rows = [("acme_us_storefront_fulfillment_orders", "u", 5, 1, 5, 1, 9, 4, "submitted", "open", "", "manual",
             T0, T0, T0, [], [line(2), line(1)], [("US", 4, "Main", "", "", "", "", "", "")], [(1, "shipping")]),
            ("acme_us_storefront_fulfillment_orders", "u", 5, 1, 6, 1, 9, 4, "submitted", "open", "", "manual",
             T0, T0, T0, [], [], [], [])]
    out = _build(spark, "fulfillment_orders", rows, ddl).collect()
    by_id = {r.id: r for r in out}
    assert len(out) == 2
    assert by_id["5"].line_items_id == "1" and by_id["5"].country_code == "US"
    assert by_id["6"].line_items_id == "N/A" and by_id["6"].destination_email is None


def test_customer_addresses_keep_the_earliest_version(spark):
    ddl = ("id bigint, customer_id bigint, address1 string, address2 string, city string, "
           "province string, country string, zip string, phone string, name string, "
           "province_code string, country_code string, country_name string, default boolean, "
           "first_name string, last_name string, company string")
    base = (7, 70, "1 Main", None, "Town", None, "Canada", "A1A", None, "Home", None, "CA", "Canada",
            True, "Ann", "Lee", None)
    rows = [("acme_ca_storefront_customer_address", "u", 2, 5, *base),
            ("acme_ca_storefront_customer_address", "u", 1, 3, *base[:2], "old street", *base[3:]),
            ("acme_ca_storefront_customer_address", "u", 1, 4, *base[:2], "older batch id", *base[3:])]
    out = _build(spark, "customer_addresses", rows, ddl).collect()
    assert [(r.address1, r._loader_batch_id) for r in out] == [("older batch id", 4)]


def test_gift_cards_take_expiry_from_updated_at_and_tender_rates_attach(spark):
    ddl = ("id bigint, balance string, created_at timestamp_ntz, updated_at timestamp_ntz, "
           "currency string, initial_value string, disabled_at timestamp_ntz, line_item_id bigint, "
           "api_client_id bigint, user_id bigint, customer_id bigint, note string, "
           "template_suffix string, last_characters string, order_id bigint")
    rows = [("acme_us_storefront_gift_cards", "u", 1, 1, 3, "10.00", T0, T0 + dt.timedelta(days=2),
             "USD", "10.00", None, None, None, None, None, None, None, "abcd", None)]
    card = _build(spark, "gift_cards", rows, ddl).first()
    assert card.expires_on == T0 + dt.timedelta(days=2)

    tddl = ("id bigint, order_id bigint, amount string, currency string, test boolean, "
            "processed_at timestamp_ntz, remote_reference string, payment_method string, user_id bigint")
    trows = [("acme_ca_storefront_tender_transactions", "u", 1, 1, 1, 2, "5.50", "CAD", False, T0, "r",
              "card", 3)]
    rates = spark.createDataFrame([(T0.date(), "USD", "CAD", decimal.Decimal("1.350000000"))],
                                  "date date, from_currency_code string, to_currency_code string, "
                                  "value decimal(38,9)")
    tender = _build(spark, "tender_transactions", trows, tddl, RateTable(rates, StageConfig())).first()
    assert tender.amount == decimal.Decimal("5.5") and tender.exchange_currency_code == "USD"
    assert tender.exchange_currency_rate == decimal.Decimal("1.35")
