"""Runnable reports: each reads its input tables from a folder of Parquet tables
(``<data_dir>/<table>.parquet``) and returns the report as a DataFrame."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shopstage.plans.analytics import (
    customers, delivery, feeds, forecast, gift_cards, history, payments, recommendations, risk, sales, stock,
)
from shopstage.session import fresh_dir, stored
from shopstage.sources.feeds import ALL_FEEDS, read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def daily_sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_sales_by_store(_t(spark, data_dir, "order_feed"))


def sales_in_usd_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_in_usd_by_month(_t(spark, data_dir, "order_feed"),
                                       _t(spark, data_dir, "exchange_rates"))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products_by_revenue(_t(spark, data_dir, "order_feed"))


def discount_code_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.discount_code_performance(_t(spark, data_dir, "order_feed"))


def tax_collected_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.tax_collected_by_title(_t(spark, data_dir, "order_feed"))


def shipping_revenue_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.shipping_revenue_by_method(_t(spark, data_dir, "order_feed"))


def net_sales_after_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.net_sales_after_refunds(_t(spark, data_dir, "order_feed"),
                                         _t(spark, data_dir, "refund_feed"))


def product_refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_refund_rate(_t(spark, data_dir, "order_feed"),
                                     _t(spark, data_dir, "refund_feed"))


def missing_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.missing_exchange_rates(_t(spark, data_dir, "order_feed"),
                                        _t(spark, data_dir, "exchange_rates"))


def order_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.order_value_quantiles_approx(_t(spark, data_dir, "order_feed"))


def distinct_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.distinct_buyers_approx(_t(spark, data_dir, "order_feed"))


def top_skus_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_skus_approx(_t(spark, data_dir, "order_feed"))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_order_summary(_t(spark, data_dir, "order_feed"))


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.monthly_cohort_retention(_t(spark, data_dir, "order_feed"))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.repeat_purchase_rate(_t(spark, data_dir, "order_feed"))


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_rfm_segments(_t(spark, data_dir, "order_feed"),
                                           _t(spark, data_dir, "exchange_rates"))


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_identity_resolution(_t(spark, data_dir, "customer_feed"),
                                                  _t(spark, data_dir, "order_feed"))


def frequently_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.frequently_bought_together(_t(spark, data_dir, "order_feed"))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.order_status_history(_t(spark, data_dir, "order_feed"))


def customer_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.customer_history_scd2(_t(spark, data_dir, "customer_feed"))


def variant_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.variant_price_history(_t(spark, data_dir, "product_feed"))


def removed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.removed_order_lines(_t(spark, data_dir, "order_feed"))


def late_arriving_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.late_arriving_versions(_t(spark, data_dir, "order_feed"))


def latest_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.latest_delivery_status(_t(spark, data_dir, "fulfillment_event_feed"))


def delivery_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_exceptions(_t(spark, data_dir, "fulfillment_event_feed"))


def carrier_transit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.carrier_transit_time(_t(spark, data_dir, "order_feed"),
                                         _t(spark, data_dir, "fulfillment_event_feed"))


def fulfillment_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.fulfillment_lead_time(_t(spark, data_dir, "order_feed"))


def checkout_recovery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.checkout_recovery_rate(_t(spark, data_dir, "checkout_feed"),
                                           _t(spark, data_dir, "order_feed"))


def inventory_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.inventory_on_hand(_t(spark, data_dir, "inventory_level_feed"))


def inventory_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.inventory_daily_snapshot(_t(spark, data_dir, "inventory_level_feed"))


def stockout_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.stockout_variants(_t(spark, data_dir, "product_feed"),
                                   _t(spark, data_dir, "inventory_level_feed"))


def payment_success_rate_by_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payment_success_rate_by_gateway(_t(spark, data_dir, "transaction_feed"))


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.order_payment_reconciliation(_t(spark, data_dir, "order_feed"),
                                                 _t(spark, data_dir, "transaction_feed"),
                                                 _t(spark, data_dir, "refund_feed"))


def payout_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payout_reconciliation(_t(spark, data_dir, "balance_transaction_feed"))


def dispute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.dispute_summary(_t(spark, data_dir, "dispute_feed"))


def _all_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {spec.table: _t(spark, data_dir, spec.table) for spec in ALL_FEEDS}


def discover_feed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.discover_feed_tables(_all_feeds(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.duplicate_delivery_report(_all_feeds(spark, data_dir))


def store_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.store_country_names(_t(spark, data_dir, "order_feed"))


def chargeback_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.chargeback_risk_scores(_t(spark, data_dir, "order_feed"),
                                       _t(spark, data_dir, "transaction_feed"),
                                       _t(spark, data_dir, "dispute_feed"))


def variant_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.variant_demand_forecast(_t(spark, data_dir, "order_feed"))


def gift_card_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    return gift_cards.gift_card_liability(_t(spark, data_dir, "gift_card_feed"))


def product_recommendations(spark: SparkSession, data_dir: str, quality_dir: str | None = None) -> DataFrame:
    """Ten products for each customer.  How well such recommendations foretell the latest
    orders, beside the best sellers, is logged and written to ``quality_dir`` (a new folder)."""
    bought = stored(recommendations.purchases(_t(spark, data_dir, "order_feed")), "purchases")
    quality_dir = quality_dir or fresh_dir(spark, "recommendation-quality")
    recommendations.hit_rates(bought).write.parquet(quality_dir)
    logging.getLogger(__name__).info("%s in %s", spark.read.parquet(quality_dir).first(), quality_dir)
    return recommendations.recommend(bought)


def product_gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_gross_margin(_t(spark, data_dir, "order_feed"), _t(spark, data_dir, "product_feed"),
                                      _t(spark, data_dir, "inventory_item_feed"))


def refund_rate_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.refund_rate_by_reason(_t(spark, data_dir, "order_feed"), _t(spark, data_dir, "refund_feed"))


def payout_fee_rate_by_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payout_fee_rate_by_gateway(_t(spark, data_dir, "balance_transaction_feed"),
                                               _t(spark, data_dir, "transaction_feed"))
