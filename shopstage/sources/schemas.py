"""The columns that raw feeds deliver.

A raw table may lack some of them (stores on an older API version) or hold nested ones as
JSON text; ``conform`` gives every feed the columns and types that the staging jobs read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

MONEY = "array<struct<amount: string, currency_code: string>>"
MONEY_SET = f"array<struct<shop_money: {MONEY}, presentment_money: {MONEY}>>"
TAX_LINES = f"""array<struct<price: string, price_set: {MONEY_SET}, rate: decimal(38,9), title: string,
    channel_liable: boolean>>"""
ADDRESS = """array<struct<first_name: string, address1: string, phone: string, city: string, zip: string,
    province: string, country: string, last_name: string, address2: string, latitude: double, longitude: double,
    name: string, country_code: string, province_code: string, company: string>>"""

#: Columns of every feed besides its own.
LOADED = "source_table string, _loader_user_id string, _loader_batch_runtime bigint, _loader_batch_id bigint"

FEED_COLUMNS = {
    "order_feed": f"""
        id bigint, admin_graphql_api_id string, name string, number bigint, order_number bigint, email string,
        contact_email string, phone string, created_at timestamp_ntz, updated_at timestamp_ntz, processed_at
        timestamp_ntz, closed_at timestamp_ntz, cancelled_at timestamp_ntz, cancel_reason string, currency string,
        presentment_currency string, financial_status string, fulfillment_status string, gateway string, source_name
        string, tags string, note string, test boolean, confirmed boolean, taxes_included boolean,
        buyer_accepts_marketing boolean, browser_ip string, landing_site string, referring_site string, cart_token
        string, checkout_id bigint, token string, customer_locale string, location_id bigint, user_id bigint,
        subtotal_price string, total_discounts string, total_line_items_price string, total_tax string, total_price
        string, current_total_price string, total_weight bigint, client_details string, total_price_set {MONEY_SET},
        tax_lines {TAX_LINES}, discount_codes array<struct<code: string, amount: string, type: string>>,
        billing_address {ADDRESS}, shipping_address {ADDRESS}, customer array<struct<id: bigint, email: string,
        created_at: timestamp_ntz, updated_at: timestamp_ntz, first_name: string, last_name: string, orders_count:
        bigint, state: string, total_spent: string, tags: string, default_address: array<struct<id: bigint,
        customer_id: bigint, city: string, country: string, zip: string, default: boolean>>>>, note_attributes
        array<struct<name: string, value: string>>, line_items array<struct<id: bigint, admin_graphql_api_id: string,
        fulfillable_quantity: bigint, fulfillment_service: string, gift_card: boolean, grams: bigint, name: string,
        price: string, price_set: {MONEY_SET}, product_exists: boolean, product_id: bigint, quantity: bigint,
        requires_shipping: boolean, sku: string, taxable: boolean, title: string, total_discount: string, variant_id:
        bigint, variant_inventory_management: string, variant_title: string, tax_lines: {TAX_LINES},
        discount_allocations: array<struct<amount: string, amount_set: {MONEY_SET}, discount_application_index:
        bigint>>, pre_tax_price: string, vendor: string, fulfillment_status: string>>, discount_applications
        array<struct<target_type: string, type: string, value: string, value_type: string, allocation_method: string,
        target_selection: string, code: string, title: string, description: string>>, fulfillments array<struct<id:
        bigint, created_at: timestamp_ntz, updated_at: timestamp_ntz, location_id: bigint, name: string, order_id:
        bigint, status: string, tracking_company: string, tracking_number: string, shipment_status: string, receipt:
        array<struct<testcase: boolean, authorization: string, gift_cards: string>>, line_items: array<struct<id:
        bigint, variant_id: bigint, sku: string, quantity: bigint, price: string>>>>, shipping_lines array<struct<id:
        bigint, code: string, price: string, price_set: {MONEY_SET}, discounted_price: string, source: string, title:
        string, carrier_identifier: string>>""",
    "refund_feed": f"""
        id bigint, order_id bigint, created_at timestamp_ntz, processed_at timestamp_ntz, note string, user_id bigint,
        restock boolean, admin_graphql_api_id string, refund_line_items array<struct<id: bigint, quantity: bigint,
        line_item_id: bigint, location_id: bigint, restock_type: string, subtotal: decimal(38,9), total_tax:
        decimal(38,9), subtotal_set: {MONEY_SET}, line_item: array<struct<id: bigint, variant_id: bigint, title:
        string, quantity: bigint, sku: string, variant_title: string, product_id: bigint, taxable: boolean, price:
        string, total_discount: string, vendor: string, tax_lines: {TAX_LINES}>>>>, transactions array<struct<id:
        bigint, order_id: bigint, kind: string, gateway: string, status: string, created_at: timestamp_ntz, test:
        boolean, authorization: string, parent_id: bigint, processed_at: timestamp_ntz, amount: string, currency:
        string, error_code: string, message: string>>""",
    "product_feed": """
        id bigint, title string, body_html string, vendor string, product_type string, created_at timestamp_ntz,
        handle string, updated_at timestamp_ntz, published_at timestamp_ntz, published_scope string, tags string,
        admin_graphql_api_id string, template_suffix string, status string, variants array<struct<id: bigint,
        product_id: bigint, title: string, price: string, sku: string, position: bigint, inventory_policy: string,
        fulfillment_service: string, inventory_management: string, option1: string, created_at: timestamp_ntz,
        updated_at: timestamp_ntz, taxable: boolean, barcode: string, grams: bigint, image_id: bigint, weight: double,
        weight_unit: string, inventory_item_id: bigint, inventory_quantity: bigint, old_inventory_quantity: bigint>>""",
    "customer_feed": """
        id bigint, email string, accepts_marketing boolean, created_at timestamp_ntz, updated_at timestamp_ntz,
        first_name string, last_name string, orders_count bigint, state string, total_spent string, verified_email
        boolean, tax_exempt boolean, tags string, currency string, phone string, note string, last_order_id bigint,
        default_address array<struct<id: bigint, customer_id: bigint, first_name: string, last_name: string, address1:
        string, city: string, province: string, country: string, zip: string, phone: string, country_code: string,
        province_code: string, default: boolean>>""",
    "transaction_feed": """
        id bigint, order_id bigint, kind string, gateway string, status string, created_at timestamp_ntz, test
        boolean, authorization string, parent_id bigint, processed_at timestamp_ntz, source_name string, amount
        string, currency string, payment_id string, admin_graphql_api_id string, message string, error_code string,
        user_id bigint, location_id bigint, device_id bigint""",
    "balance_transaction_feed": """
        id bigint, type string, test boolean, payout_id bigint, payout_status string, currency string, amount string,
        fee string, net string, source_id bigint, source_type string, processed_at timestamp_ntz, source_order_id
        bigint, source_order_transaction_id bigint""",
    "dispute_feed": """
        id bigint, order_id bigint, type string, amount string, currency string, reason string, network_reason_code
        string, status string, evidence_due_by timestamp_ntz, evidence_sent_on timestamp_ntz, finalized_on
        timestamp_ntz, initiated_at timestamp_ntz""",
    "checkout_feed": """
        id bigint, token string, cart_token string, email string, buyer_accepts_marketing boolean, created_at
        timestamp_ntz, updated_at timestamp_ntz, taxes_included boolean, total_weight bigint, currency string,
        customer_locale string, name string, abandoned_checkout_url string, source_name string, presentment_currency
        string, total_discounts string, total_line_items_price string, total_price string, total_tax string,
        subtotal_price string, landing_site string, referring_site string, gateway string, completed_at timestamp_ntz""",
    "fulfillment_event_feed": """
        id bigint, fulfillment_id bigint, status string, happened_at timestamp_ntz, shop_id bigint, created_at
        timestamp_ntz, updated_at timestamp_ntz, order_id bigint, admin_graphql_api_id string, message string, country
        string, estimated_delivery_at timestamp_ntz, city string, province string, zip string, latitude double,
        longitude double, address1 string""",
    "inventory_level_feed": """
        inventory_item_id bigint, location_id bigint, available bigint, updated_at timestamp_ntz, admin_graphql_api_id
        string""",
    "location_feed": """
        id bigint, name string, address1 string, city string, zip string, province string, country string, created_at
        timestamp_ntz, updated_at timestamp_ntz, country_code string, province_code string, legacy boolean, active
        boolean, phone string""",
    "gift_card_feed": """
        id bigint, balance string, created_at timestamp_ntz, updated_at timestamp_ntz, currency string, initial_value
        string, disabled_at timestamp_ntz, line_item_id bigint, api_client_id bigint, user_id bigint, customer_id
        bigint, note string, template_suffix string, last_characters string, order_id bigint, expires_on date""",
    "inventory_item_feed": """
        id bigint, sku string, created_at timestamp_ntz, updated_at timestamp_ntz, requires_shipping boolean, cost
        string, tracked boolean, admin_graphql_api_id string, locationId bigint, inventory_item_id bigint,
        country_code_of_origin string""",
    "customer_address_feed": """
        id bigint, customer_id bigint, address1 string, address2 string, city string, province string, country string,
        zip string, phone string, name string, province_code string, country_code string, country_name string, default
        boolean, first_name string, last_name string, company string""",
    "fulfillment_order_feed": """
        id bigint, shop_id bigint, order_id bigint, assigned_location_id bigint, request_status string, status string,
        supported_actions string, fulfillment_service_handle string, fulfill_at timestamp_ntz, created_at
        timestamp_ntz, updated_at timestamp_ntz, destination array<struct<id: bigint, address1: string, address2:
        string, city: string, country: string, email: string, first_name: string, last_name: string, phone: string,
        province: string, zip: string, company: string>>, line_items array<struct<id: bigint, shop_id: bigint,
        fulfillment_order_id: bigint, quantity: bigint, line_item_id: bigint, inventory_item_id: bigint,
        fulfillable_quantity: bigint, variant_id: bigint>>, assigned_location array<struct<country_code: string,
        location_id: bigint, name: string, address1: string, address2: string, city: string, phone: string, province:
        string, zip: string>>, delivery_method array<struct<id: bigint, method_type: string>>""",
}


def feed_schema(table: str) -> StructType:
    return StructType.fromDDL(f"{LOADED}, {FEED_COLUMNS[table]}")


def empty_feed(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], feed_schema(table))


def _decoded(name: str, kind: ArrayType):
    """JSON text as ``kind``.  Whatever isn't one JSON array fails the job; null stays null."""
    text = F.trim(F.col(name))
    options = {"mode": "FAILFAST", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
    broken = F.raise_error(F.concat(F.lit(f"{name} is not a JSON array: "), F.left(text, F.lit(100))))
    return F.when(text.isNull() | (text.startswith("[") & text.endswith("]")), F.from_json(name, kind, options)).otherwise(broken.cast(kind))


def conform(feed: DataFrame, table: str) -> DataFrame:
    """``feed`` with nested columns decoded from JSON text and missing columns as nulls.

    Feeds without declared columns are returned as they are."""
    if table not in FEED_COLUMNS:
        return feed
    have, changed = {f.name: f.dataType for f in feed.schema}, {}
    for field in feed_schema(table):
        if field.name not in have:
            if not field.name.startswith("_loader") or field.name[1:] not in have:
                changed[field.name] = F.lit(None).cast(field.dataType)
        elif isinstance(field.dataType, ArrayType) and isinstance(have[field.name], StringType):
            changed[field.name] = _decoded(field.name, field.dataType)
    return feed.withColumns(changed) if changed else feed
