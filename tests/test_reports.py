"""Reports equal the independent SQL statement of the same figures."""

import pytest

from compare import assert_same
from shopstage import reports
from shopstage.sqlfiles import read_sql

REPORTS = [
    "daily_sales_by_store", "sales_in_usd_by_month", "top_products_by_revenue",
    "discount_code_performance", "tax_collected_by_title", "shipping_revenue_by_method",
    "net_sales_after_refunds", "product_refund_rate", "missing_exchange_rates", "top_skus_approx",
    "customer_order_summary", "monthly_cohort_retention", "repeat_purchase_rate",
    "customer_rfm_segments", "frequently_bought_together", "order_status_history",
    "customer_history_scd2", "variant_price_history", "removed_order_lines",
    "late_arriving_versions", "latest_delivery_status", "delivery_exceptions",
    "carrier_transit_time", "fulfillment_lead_time", "checkout_recovery_rate",
    "inventory_on_hand", "inventory_daily_snapshot", "stockout_variants",
    "payment_success_rate_by_gateway", "order_payment_reconciliation", "payout_reconciliation",
    "dispute_summary", "discover_feed_tables", "duplicate_delivery_report", "store_country_names",
    "product_gross_margin", "refund_rate_by_reason", "payout_fee_rate_by_gateway",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, name):
    assert_same(getattr(reports, name)(spark, sf001), sf001,
                read_sql("shopstage.plans.analytics", name))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same(getattr(reports, name)(spark, odd), odd, read_sql("shopstage.plans.analytics", name))
