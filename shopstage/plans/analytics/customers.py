"""Customer reports: order summaries, cohorts, repeat rates, RFM scores, identities and
products bought together."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstage.functions.columns import MONEY, money
from shopstage.operators.graph import connected_components
from shopstage.operators.joins import small_side
from shopstage.operators.ranking import global_rank
from shopstage.plans.analytics.current import ORDER_ROWS, current_orders, month_of
from shopstage.plans.analytics.sales import with_usd_amount
from shopstage.session import shared_dir
from shopstage.sources.feeds import CUSTOMERS, select_feed


def customer_of(o: DataFrame) -> DataFrame:
    """Current orders with ``customer_id``: the id of the order's customer element;
    guests (no element or a NULL id) are dropped."""
    return (o.withColumn("customer_id", F.get(F.col("customer"), 0)["id"])
            .where(F.col("customer_id").isNotNull()))


def customer_order_summary(order_feed: DataFrame) -> DataFrame:
    """Orders, first and last order time and total spent per customer and currency."""
    o = customer_of(current_orders(order_feed))
    return (o.groupBy("customer_id", "currency")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.min("created_at").alias("first_order_at"),
                 F.max("created_at").alias("last_order_at"),
                 F.sum(money("total_price")).cast(MONEY).alias("total_spent")))


def monthly_cohort_retention(order_feed: DataFrame) -> DataFrame:
    """Share of each first-order month's customers who order in each later month."""
    o = customer_of(current_orders(order_feed))
    months = o.select("customer_id", month_of("created_at").alias("month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = months.join(first, "customer_id")
    offset = ((F.year("month") - F.year("cohort_month")) * 12
              + F.month("month") - F.month("cohort_month")).cast("bigint")
    per_offset = (active.groupBy("cohort_month", offset.alias("month_offset"))
                  .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = per_offset.join(sizes, "cohort_month")
    return out.select("cohort_month", "month_offset", "cohort_size", "active_customers",
                      (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def repeat_purchase_rate(order_feed: DataFrame) -> DataFrame:
    """Customers with a current order, those with two or more, and their share, per
    brand and store."""
    o = customer_of(current_orders(order_feed))
    per = o.groupBy("brand", "store", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per.groupBy("brand", "store").agg(F.count(F.lit(1)).alias("customers"),
                                            F.count_if(F.col("n") >= 2).alias("repeat_customers"))
    return agg.withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def customer_rfm_segments(order_feed: DataFrame, rates: DataFrame,
                          now: date = date(2025, 7, 3)) -> DataFrame:
    """Recency, frequency and monetary (USD) value per customer, each scored into
    quintiles 1..5 by its rank among all customers (5 is best)."""
    o = with_usd_amount(customer_of(current_orders(order_feed)), rates)
    per = (o.groupBy("customer_id")
           .agg(F.max("created_at").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                F.sum(F.coalesce(F.when(F.col("_converted"), F.col("_usd")), F.lit(0.0))).alias("monetary")))
    per = per.withColumn("recency_days",
                         F.datediff(F.lit(now), F.to_date("_last")).cast("bigint")).drop("_last")
    shared_dir(per.sparkSession)
    per = per.checkpoint(eager=True)
    n = per.count()
    ranked = global_rank(per, "recency_days", "_rr", ascending=False)
    ranked = global_rank(ranked, "frequency", "_fr", ascending=True)
    ranked = global_rank(ranked, "monetary", "_mr", ascending=True)

    def score(r: str):
        return (F.floor(F.lit(5) * (F.col(r) - 1) / F.lit(n)) + 1).cast("bigint")

    return ranked.select("customer_id", "recency_days", "frequency", "monetary",
                         score("_rr").alias("r_score"), score("_fr").alias("f_score"),
                         score("_mr").alias("m_score"))


def _norm_email(c):
    e = F.lower(F.trim(c))
    return F.when(e != "", e)


def customer_identity_resolution(customer_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Customer ids that share an email (trimmed, lower-cased), directly or through a
    chain, form one identity, named by its smallest id."""
    cust = select_feed(customer_feed, CUSTOMERS).select(
        F.col("id").alias("node"), _norm_email(F.col("email")).alias("key"))
    orders = select_feed(order_feed, ORDER_ROWS).select(
        F.col("email").alias("order_email"), F.explode("customer").alias("c"))
    from_orders = orders.select(F.col("c.id").alias("node"),
                                F.explode(F.array(_norm_email(F.col("c.email")),
                                                  _norm_email(F.col("order_email")))).alias("key"))
    links = cust.unionByName(from_orders).where(F.col("node").isNotNull())
    nodes = links.select("node")
    edges = links.where(F.col("key").isNotNull())
    comp = connected_components(edges, nodes)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("identity_size"))
    emails = (edges.distinct().join(comp, "node").groupBy("component")
              .agg(F.countDistinct("key").alias("emails")))
    out = comp.join(sizes, "component").join(emails, "component", "left")
    return out.select(F.col("node").alias("customer_id"), F.col("component").alias("identity_id"),
                      "identity_size", F.coalesce("emails", F.lit(0)).cast("bigint").alias("emails"))


def frequently_bought_together(order_feed: DataFrame, min_orders: int = 20) -> DataFrame:
    """Variant pairs bought together in at least ``min_orders`` current orders.

    A pair can only qualify if both variants do on their own, so each order's variant set
    is first cut to the variants present in at least ``min_orders`` orders; only pairs of
    those are formed.
    """
    o = current_orders(order_feed)
    sets = o.select(F.struct("source_table", "id").alias("basket"),
                    F.array_distinct(F.filter(F.coalesce(F.col("line_items.variant_id"), F.array()),
                                              lambda v: v.isNotNull())).alias("s"))
    sets = sets.where(F.size("s") > 0)
    baskets = sets.count()
    items = sets.select("basket", F.explode("s").alias("v"))
    frequent = items.groupBy("v").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    kept = items.join(small_side(frequent.select("v")), "v", "left_semi")
    cut = (kept.groupBy("basket").agg(F.array_sort(F.collect_list("v")).alias("s"))
           .where(F.size("s") >= 2))
    pairs = cut.select(F.explode(F.flatten(F.transform(
        "s", lambda a: F.transform(F.filter("s", lambda b: b > a),
                                   lambda b: F.struct(a.alias("variant_a"), b.alias("variant_b")))))).alias("p"))
    counted = (pairs.groupBy(F.col("p.variant_a").alias("variant_a"), F.col("p.variant_b").alias("variant_b"))
               .agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders))
    return counted.withColumn("support", F.col("orders") / F.lit(baskets))
