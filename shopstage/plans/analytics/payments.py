"""Payment reports: gateway success, order reconciliation, payouts and disputes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstage.functions.columns import MONEY, money
from shopstage.plans.analytics.current import current_of, current_orders, current_refunds, month_of
from shopstage.sources.feeds import BALANCE_TRANSACTIONS, DISPUTES, TRANSACTIONS


def _zero():
    return F.lit(0).cast(MONEY)


def payment_success_rate_by_gateway(transaction_feed: DataFrame) -> DataFrame:
    """Payment attempts (sales and authorizations), successes and success rate per
    gateway and month."""
    t = current_of(transaction_feed, TRANSACTIONS)
    t = t.where((F.col("test") == F.lit(False)) & F.col("kind").isin("sale", "authorization"))
    agg = (t.groupBy("gateway", month_of("created_at").alias("month"))
           .agg(F.count(F.lit(1)).alias("attempts"),
                F.count_if(F.col("status") == "success").alias("successes")))
    return agg.withColumn("success_rate", F.col("successes") / F.col("attempts"))


def order_payment_reconciliation(order_feed: DataFrame, transaction_feed: DataFrame,
                                 refund_feed: DataFrame) -> DataFrame:
    """Each current order's total against its captured payments and refunded amounts."""
    o = current_orders(order_feed)
    t = current_of(transaction_feed, TRANSACTIONS)
    captured = (t.where((F.col("status") == "success") & F.col("kind").isin("sale", "capture"))
                .groupBy(F.col("order_id").alias("__oid"))
                .agg(F.sum(money("amount")).alias("captured")))
    r = current_refunds(refund_feed).select(F.col("order_id").alias("__oid"),
                                            F.explode("transactions").alias("tx"))
    refunded = (r.where(F.col("tx.status") == "success").groupBy("__oid")
                .agg(F.sum(money("tx.amount")).alias("refunded")))
    j = (o.join(captured, o["id"] == captured["__oid"], "left").drop("__oid")
         .join(refunded, o["id"] == refunded["__oid"], "left").drop("__oid"))
    total = money("total_price")
    cap = F.coalesce(F.col("captured"), _zero()).cast(MONEY)
    return j.select("brand", "store", F.col("id").alias("order_id"), "currency",
                    total.alias("total_price"), cap.alias("captured"),
                    F.coalesce(F.col("refunded"), _zero()).cast(MONEY).alias("refunded"),
                    (total - cap).cast(MONEY).alias("difference"))


def payout_reconciliation(balance_feed: DataFrame) -> DataFrame:
    """Balance movements summed per payout, the payout's latest status and the count of
    movements whose amount minus fee differs from net."""
    b = current_of(balance_feed, BALANCE_TRANSACTIONS).where(F.col("payout_id").isNotNull())
    b = b.withColumns({"__a": money("amount"), "__f": money("fee"), "__n": money("net")})
    latest = F.max_by("payout_status", F.struct(F.col("processed_at"), F.col("id")))
    return (b.groupBy("payout_id")
            .agg(F.count(F.lit(1)).alias("movements"),
                 F.sum("__a").cast(MONEY).alias("amount"), F.sum("__f").cast(MONEY).alias("fee"),
                 F.sum("__n").cast(MONEY).alias("net"), latest.alias("payout_status"),
                 F.count_if((F.col("__a") - F.col("__f")) != F.col("__n")).alias("mismatched")))


def dispute_summary(dispute_feed: DataFrame) -> DataFrame:
    """Count and value of current disputes per store, currency, reason and status."""
    d = current_of(dispute_feed, DISPUTES)
    return (d.groupBy("brand", "store", "currency", "reason", "status")
            .agg(F.count(F.lit(1)).alias("disputes"),
                 F.sum(money("amount")).cast(MONEY).alias("amount")))


def payout_fee_rate_by_gateway(balance_feed: DataFrame, transaction_feed: DataFrame) -> DataFrame:
    """Fees as a share of the gross charges paid out, per payment gateway, currency and month.

    A charge belongs to the gateway of the payment it came from; without one the gateway is null."""
    charges = current_of(balance_feed, BALANCE_TRANSACTIONS).where((F.col("type") == "charge") & F.col("payout_id").isNotNull())
    gateways = (current_of(transaction_feed, TRANSACTIONS).groupBy(F.col("id").alias("source_id"))
                .agg(F.min_by("gateway", "source_table").alias("gateway")))
    out = (charges.select("source_id", "currency", month_of("processed_at").alias("month"), "amount", "fee")
           .join(gateways, "source_id", "left").groupBy("gateway", "currency", "month")
           .agg(F.count("*").alias("movements"), F.coalesce(F.sum(money("amount")), _zero()).cast(MONEY).alias("gross"),
                F.coalesce(F.sum(money("fee")), _zero()).cast(MONEY).alias("fees")))
    return out.withColumn("fee_rate", F.when(F.col("gross") != 0, F.col("fees").cast("double") / F.col("gross").cast("double")))
