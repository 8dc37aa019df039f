"""Registry of the staged entity tables: how each is built, keyed, laid out and checked."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from shopstage.plans import orders, records, refunds, storefront
from shopstage.sources import feeds
from shopstage.sources.feeds import FeedSpec

ORDER_NOT_NULL = ("order_id", "created_at", "email", "order_number", "processed_at", "updated_at")
REFUND_NOT_NULL = ("refund_id", "order_id", "created_at", "user_id", "processed_at")

TRACKING_STATUSES = ("status", "in_transit", "confirmed", "out_for_delivery", "label_printed",
                     "delivered", "label_purchased", "attempted_delivery", "failure")
PAYOUT_STATUSES = ("in_transit", "pending", "paid")


@dataclass(frozen=True)
class Entity:
    """One staged table.

    ``merge_key`` identifies the rows a refresh replaces; ``partition_by`` is the time
    column whose day partitions the table (None for an unpartitioned table);
    ``cluster_by`` orders rows within a partition.  The check fields declare the data
    checks run on the table.
    """

    name: str
    feed: FeedSpec
    build: Callable
    uses_rates: bool
    merge_key: tuple[str, ...]
    partition_by: str | None
    cluster_by: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    accepted: dict[str, tuple] = field(default_factory=dict)
    unique: tuple[str, ...] | None = None
    recency: str | None = None

    @property
    def unique_key(self) -> tuple[str, ...]:
        return self.unique if self.unique is not None else self.merge_key


def _order(name, build, key, cluster, extra_not_null=(), not_null=None, unique=None):
    return Entity(name, feeds.ORDERS, build, True, key, "created_at", cluster,
                  not_null=(not_null or ORDER_NOT_NULL) + tuple(extra_not_null),
                  unique=unique, recency="updated_at")


def _flat(name, key, partition, cluster, not_null, accepted, recency):
    spec = storefront.SPECS[name]
    return Entity(name, spec.feed, storefront.builder(name), spec.rate is not None, key, partition,
                  cluster, not_null=not_null, accepted=accepted, recency=recency)


ENTITIES: dict[str, Entity] = {e.name: e for e in [
    Entity("abandoned_checkouts", feeds.CHECKOUTS, records.build_abandoned_checkouts, True,
           ("id",), "created_at", ("id",), not_null=("id", "email", "created_at", "updated_at"),
           recency="updated_at"),
    Entity("balance_transactions", feeds.BALANCE_TRANSACTIONS, records.build_balance_transactions,
           True, ("id",), "processed_at", ("id",),
           not_null=("id", "payout_id", "payout_status", "processed_at"),
           accepted={"payout_status": PAYOUT_STATUSES}, recency="processed_at"),
    Entity("customers", feeds.CUSTOMERS, records.build_customers, True, ("customers_id",),
           "updated_at", ("customers_id",),
           not_null=("customers_id", "email", "created_at", "updated_at"), recency="updated_at"),
    Entity("disputes", feeds.DISPUTES, records.build_disputes, True, ("id", "order_id"),
           "initiated_at", ("id", "order_id"),
           not_null=("id", "order_id", "type", "status", "initiated_at"), recency="initiated_at"),
    Entity("fulfillment_events", feeds.FULFILLMENT_EVENTS, records.build_fulfillment_events, False,
           ("id", "fulfillment_id"), "created_at", ("id",),
           not_null=("id", "status", "fulfillment_id", "created_at", "updated_at", "order_id"),
           accepted={"status": TRACKING_STATUSES}, recency="updated_at"),
    Entity("inventory_levels", feeds.INVENTORY_LEVELS, records.build_inventory_levels, False,
           ("inventory_item_id", "location_id"), "updated_at", ("inventory_item_id",),
           not_null=("inventory_item_id", "location_id", "updated_at"), recency="updated_at"),
    Entity("locations", feeds.LOCATIONS, records.build_locations, False, ("id",), "created_at",
           ("id",), not_null=("id", "zip", "country", "created_at", "updated_at", "legacy", "active"),
           accepted={"legacy": (True, False), "active": (True, False)}, recency="updated_at"),
    _order("orders", orders.build_orders, ("order_id",), ("order_id",)),
    _order("order_addresses", orders.build_order_addresses, ("order_id", "email"),
           ("order_id", "email")),
    _order("order_customers", orders.build_order_customers, ("order_id", "customer_id"),
           ("order_id",), extra_not_null=("customer_id", "customer_created_at", "customer_email",
                                          "customer_updated_at")),
    _order("order_discount_allocations", orders.build_order_discount_allocations,
           ("id", "line_items_id", "discount_application_index"),
           ("id", "line_items_id", "discount_application_index"),
           not_null=("id", "created_at", "email", "order_number", "processed_at", "updated_at",
                     "line_items_id", "discount_application_index")),
    _order("order_discount_applications", orders.build_order_discount_applications,
           ("order_id", "discount_applications_target_type", "discount_applications_type",
            "discount_applications_value_type", "_seq_id"), ("order_id",),
           extra_not_null=("discount_applications_target_type", "discount_applications_type",
                           "discount_applications_value_type", "_seq_id")),
    _order("order_fulfillments", orders.build_order_fulfillments,
           ("order_id", "fulfillments_id", "line_items_id"), ("order_id",),
           extra_not_null=("fulfillments_id", "line_items_id")),
    _order("order_line_items", orders.build_order_line_items, ("order_id", "line_items_id"),
           ("order_id", "line_items_id"), extra_not_null=("line_items_id", "line_items_variant_id")),
    _order("order_line_taxes", orders.build_order_line_taxes,
           ("order_id", "line_items_id", "tax_lines_title", "_seq_id"),
           ("order_id", "line_items_id", "tax_lines_title"),
           extra_not_null=("line_items_id", "tax_lines_title", "_seq_id")),
    _order("order_note_attributes", orders.build_order_note_attributes,
           ("order_id", "note_attributes_name"), ("order_id",), unique=("order_id",)),
    _order("order_shipping_lines", orders.build_order_shipping_lines,
           ("order_id", "shipping_lines_id"), ("order_id", "shipping_lines_id"),
           extra_not_null=("shipping_lines_id",)),
    Entity("products", feeds.PRODUCTS, records.build_products, False,
           ("variants_sku", "id", "variant_id"), "created_at", ("variants_sku",),
           not_null=("id", "vendor", "created_at", "updated_at", "variant_id", "variants_sku"),
           recency="updated_at"),
    Entity("refund_line_taxes", feeds.REFUNDS, refunds.build_refund_line_taxes, True,
           ("refund_id", "refund_line_items_id", "tax_lines_title", "_seq_id"), "created_at",
           ("refund_id",), not_null=REFUND_NOT_NULL + ("refund_line_items_id",
                                                       "line_item_id",
                                                       "tax_lines_title", "_seq_id")),
    Entity("refund_line_details", feeds.REFUNDS, refunds.build_refund_line_details, True,
           ("refund_id", "refund_line_items_id", "line_item_variant_id"), "created_at",
           ("refund_id",), not_null=REFUND_NOT_NULL + ("refund_line_items_id",
                                                       "line_item_id",
                                                       "line_item_variant_id")),
    Entity("refund_lines", feeds.REFUNDS, refunds.build_refund_lines, True,
           ("refund_id", "refund_line_items_id"), "created_at", ("refund_id",),
           not_null=REFUND_NOT_NULL + ("refund_line_items_id",)),
    Entity("refund_transactions", feeds.REFUNDS, refunds.build_refund_transactions, True,
           ("refund_id", "transactions_id", "_seq_id"), "created_at", ("refund_id",),
           not_null=REFUND_NOT_NULL + ("transactions_id", "_seq_id")),
    Entity("transactions", feeds.TRANSACTIONS, records.build_transactions, True, ("id",),
           "created_at", ("id",),
           not_null=("id", "order_id", "created_at", "processed_at", "payment_id", "user_id"),
           recency="created_at"),
    *[_flat(*row) for row in [
        ("carrier_services", ("id",), None, ("id",), ("id", "active"),
         {"active": (True, False)}, None),
        ("collects", ("id",), "created_at", ("id",),
         ("id", "collection_id", "product_id", "created_at", "updated_at"), {}, "updated_at"),
        ("countries", ("id", "provinces_id"), None, ("provinces_id",),
         ("id", "name", "code", "provinces_id"), {}, None),
        ("custom_collections", ("id",), "updated_at", ("id",),
         ("id", "handle", "title", "updated_at"), {}, "updated_at"),
        ("customer_addresses", ("customer_id", "id"), None, ("customer_id",),
         ("id", "customer_id", "country"), {}, None),
        ("store_events", ("id",), "created_at", ("id",),
         ("id", "subject_type", "verb", "created_at"), {}, "created_at"),
        ("fulfillment_orders", ("id", "order_id", "line_items_id"), "created_at",
         ("order_id", "line_items_id"),
         ("id", "order_id", "request_status", "status", "destination_email", "line_items_id",
          "created_at", "updated_at"),
         {"request_status": ("unsubmitted", "submitted"), "status": ("open", "closed")}, "updated_at"),
        ("gift_cards", ("id",), "created_at", ("id",), ("id", "created_at", "updated_at"), {},
         "updated_at"),
        ("inventory_items", ("id", "sku"), "created_at", ("id", "sku"),
         ("id", "sku", "created_at", "updated_at", "requires_shipping", "tracked", "inventory_item_id"),
         {"requires_shipping": (True, False), "tracked": (True, False)}, "updated_at"),
        ("payouts", ("id",), "date", ("id",), ("id", "date", "status"),
         {"status": ("in_transit", "paid")}, "date"),
        ("policies", ("title",), "created_at", ("title",), ("created_at", "updated_at", "title"), {},
         None),
        ("price_rules", ("id",), "created_at", ("id",),
         ("id", "target_type", "starts_at", "created_at", "updated_at", "title"), {}, "updated_at"),
        ("product_metafields", ("id",), "created_at", ("id",),
         ("id", "owner_id", "created_at", "updated_at"), {}, "updated_at"),
        ("shop", ("id",), "created_at", ("id",), ("id", "email", "created_at", "updated_at"), {},
         "updated_at"),
        ("smart_collections", ("id",), "updated_at", ("id",), ("id", "updated_at"), {}, "updated_at"),
        ("tender_transactions", ("id",), "processed_at", ("id",),
         ("id", "order_id", "processed_at", "payment_method"), {}, "processed_at"),
    ]],
]}
