"""Sales reports over current orders: daily and monthly totals, products, discounts, taxes,
shipping, refunds, exchange-rate coverage and approximate distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstage.functions.columns import MONEY, money
from shopstage.operators.flatten import narrow
from shopstage.operators.joins import small_side
from shopstage.operators.versions import latest_row
from shopstage.plans.analytics.current import current_of, current_orders, current_refunds, month_of
from shopstage.sources.feeds import INVENTORY_ITEMS, PRODUCTS, select_feed


def _zero():
    return F.lit(0).cast(MONEY)


def _line_totals(o: DataFrame) -> DataFrame:
    """Per order: units and gross (price x quantity) of its lines, computed on the line
    array in place, without flattening the order."""
    lines = F.coalesce(narrow("line_items", ["price", "quantity"]), F.array())
    qty = F.aggregate(lines, F.lit(0).cast("bigint"),
                      lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0)).cast("bigint"))

    def product(x):
        return (money(x["price"]) * x["quantity"]).cast(MONEY)

    gross = F.aggregate(lines, _zero(), lambda acc, x: (acc + F.coalesce(product(x), _zero())).cast(MONEY))
    priced = F.size(F.filter(lines, lambda x: product(x).isNotNull()))
    return o.withColumns({"_units": qty, "_gross": F.when(priced > 0, gross)})


def daily_sales_by_store(order_feed: DataFrame) -> DataFrame:
    """Order count, units, gross line sales, discounts, tax and order totals per brand,
    store, currency and day of creation."""
    o = _line_totals(current_orders(order_feed))
    return (o.groupBy("brand", "store", "currency", F.to_date("created_at").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("_units").cast("bigint").alias("units"),
                 F.sum("_gross").cast(MONEY).alias("gross_sales"),
                 F.sum(money("total_discounts")).cast(MONEY).alias("discounts"),
                 F.sum(money("total_tax")).cast(MONEY).alias("tax"),
                 F.sum(money("total_price")).cast(MONEY).alias("total_sales")))


def usd_rates(rates: DataFrame) -> DataFrame:
    """Daily USD-based rate per currency (repeated rate rows agree)."""
    return (rates.where(F.col("from_currency_code") == "USD")
            .groupBy(F.col("to_currency_code").alias("_to"), F.col("date").alias("_day"))
            .agg(F.max("value").cast(MONEY).alias("_usd_rate")))


def with_usd_amount(o: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``_usd`` (total_price in US dollars, as double) and ``_converted``."""
    r = small_side(usd_rates(rates))
    j = o.join(r, (o["currency"] == r["_to"]) & (F.to_date(o["created_at"]) == r["_day"]), "left")
    rate = F.when(F.col("currency") == "USD", F.lit(1).cast(MONEY)).otherwise(F.col("_usd_rate"))
    return j.withColumns({
        "_converted": rate.isNotNull(),
        "_usd": money("total_price").cast("double") * rate.cast("double"),
    }).drop("_to", "_day", "_usd_rate")


def sales_in_usd_by_month(order_feed: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly order totals in US dollars at the daily rate of each order's creation day."""
    o = with_usd_amount(current_orders(order_feed), rates)
    return (o.groupBy("brand", "store", month_of("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(~F.col("_converted")).alias("unconverted_orders"),
                 F.coalesce(F.sum(F.when(F.col("_converted"), F.col("_usd"))), F.lit(0.0))
                 .alias("total_usd")))


def _lines(o: DataFrame, fields: list[str]) -> DataFrame:
    """One row per order line, carrying only ``fields`` of the line."""
    return o.select("brand", "store", "currency", "created_at", "source_table", "id",
                    F.explode(narrow("line_items", fields)).alias("li"))


def top_products_by_revenue(order_feed: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` variants by line revenue per brand, store and month."""
    lines = _lines(current_orders(order_feed), ["variant_id", "price", "quantity"]).where(
        F.col("li.variant_id").isNotNull())
    agg = (lines.groupBy("brand", "store", month_of("created_at").alias("month"),
                         F.col("li.variant_id").alias("variant_id"))
           .agg(F.sum((money("li.price") * F.col("li.quantity")).cast(MONEY)).cast(MONEY).alias("revenue"),
                F.sum("li.quantity").cast("bigint").alias("units")))
    w = Window.partitionBy("brand", "store", "month").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("variant_id").asc())
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= top)
    return ranked.select("brand", "store", "month", "rank", "variant_id", "revenue", "units")


def discount_code_performance(order_feed: DataFrame) -> DataFrame:
    """Orders, discount given and order revenue per brand, store, currency and discount
    code (codes compared trimmed and upper-cased)."""
    o = current_orders(order_feed)
    codes = (o.select("brand", "store", "currency", "source_table", "id", "total_price",
                      F.explode("discount_codes").alias("dc"))
             .withColumn("code", F.upper(F.trim(F.col("dc.code"))))
             .where(F.col("code").isNotNull() & (F.col("code") != "")))
    per_order = (codes.groupBy("brand", "store", "currency", "code", "source_table", "id")
                 .agg(F.sum(money("dc.amount")).alias("_amount"),
                      F.first(money("total_price")).alias("_total")))
    return (per_order.groupBy("brand", "store", "currency", "code")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("_amount").cast(MONEY).alias("discount_amount"),
                 F.sum("_total").cast(MONEY).alias("order_revenue")))


def tax_collected_by_title(order_feed: DataFrame) -> DataFrame:
    """Line tax lines counted and summed per brand, store, currency, month and title."""
    o = current_orders(order_feed)
    taxes = o.select("brand", "store", "currency", "created_at",
                     F.explode(narrow("line_items", ["title", "price"],
                                      ["tax_lines.title", "tax_lines.price"])).alias("tl"))
    return (taxes.groupBy("brand", "store", "currency", month_of("created_at").alias("month"),
                          F.col("tl.title").alias("title"))
            .agg(F.count(F.lit(1)).alias("tax_lines"),
                 F.sum(money("tl.price")).cast(MONEY).alias("tax_amount")))


def shipping_revenue_by_method(order_feed: DataFrame) -> DataFrame:
    """Shipping lines, price and discounted price per brand, store, currency and method."""
    o = current_orders(order_feed)
    sl = o.select("brand", "store", "currency",
                  F.explode(narrow("shipping_lines", ["title", "price", "discounted_price"])).alias("sl"))
    return (sl.groupBy("brand", "store", "currency", F.col("sl.title").alias("title"))
            .agg(F.count(F.lit(1)).alias("shipping_lines"),
                 F.sum(money("sl.price")).cast(MONEY).alias("price"),
                 F.sum(money("sl.discounted_price")).cast(MONEY).alias("discounted_price")))


def order_homes(o: DataFrame) -> DataFrame:
    """One current order row per order id (the smallest raw table name when an id is in
    several tables): the brand, store and currency a refund is attributed to."""
    w = Window.partitionBy("id").orderBy(F.col("source_table").asc())
    return (o.select("id", "source_table", "brand", "store", "currency")
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "source_table"))


def refund_subtotals(refund_feed: DataFrame) -> DataFrame:
    """Per current refund: its order id, creation time, note and summed refund line subtotal."""
    r = current_refunds(refund_feed)
    lines = F.coalesce(narrow("refund_line_items", ["subtotal"]), F.array())
    total = F.aggregate(lines, _zero(), lambda acc, x: (acc + F.coalesce(x["subtotal"].cast(MONEY), _zero())).cast(MONEY))
    has = F.size(F.filter(lines, lambda x: x["subtotal"].isNotNull())) > 0
    return r.select("order_id", "created_at", "note", F.when(has, total).alias("_refunded"))


def net_sales_after_refunds(order_feed: DataFrame, refund_feed: DataFrame) -> DataFrame:
    """Gross order sales, refunded amounts and net sales per brand, store, currency and
    month (orders by creation month, refunds by the refund's month)."""
    o = current_orders(order_feed)
    gross = (o.groupBy("brand", "store", "currency", month_of("created_at").alias("month"))
             .agg(F.sum(money("total_price")).cast(MONEY).alias("gross"))
             .withColumn("refunded", F.lit(None).cast(MONEY)))
    homes = order_homes(o)
    refunds = refund_subtotals(refund_feed)
    refunded = (refunds.join(homes, refunds["order_id"] == homes["id"], "inner")
                .groupBy("brand", "store", "currency", month_of("created_at").alias("month"))
                .agg(F.sum("_refunded").cast(MONEY).alias("refunded"))
                .withColumn("gross", F.lit(None).cast(MONEY)))
    both = gross.unionByName(refunded)
    out = (both.groupBy("brand", "store", "currency", "month")
           .agg(F.coalesce(F.sum("gross"), _zero()).cast(MONEY).alias("gross"),
                F.coalesce(F.sum("refunded"), _zero()).cast(MONEY).alias("refunded")))
    return out.withColumn("net", (F.col("gross") - F.col("refunded")).cast(MONEY))


def refund_rate_by_reason(order_feed: DataFrame, refund_feed: DataFrame) -> DataFrame:
    """Refunds, refunded amount and refunded orders as a share of the month's orders, per
    brand, store, currency, month and category: the refund's note without regard to letter
    case and spacing, null without any text."""
    o = current_orders(order_feed)
    group = ["brand", "store", "currency", "month"]
    placed = o.groupBy("brand", "store", "currency", month_of("created_at").alias("month")).agg(F.count("*").alias("placed"))
    note = F.trim(F.regexp_replace(F.lower("note"), "[ \\t\\r\\n]+", " "))
    homes = order_homes(o).withColumnRenamed("id", "order_id")
    refunds = (refund_subtotals(refund_feed).join(homes, "order_id")
               .groupBy("brand", "store", "currency", month_of("created_at").alias("month"), F.when(note != "", note).alias("category"))
               .agg(F.count("*").alias("refunds"), F.coalesce(F.sum("_refunded"), _zero()).cast(MONEY).alias("refunded"),
                    F.countDistinct("order_id").alias("refunded_orders")))
    same = [refunds[c].eqNullSafe(placed[c]) for c in group]
    return refunds.join(placed, same, "left").select(
        *[refunds[c] for c in group], "category", "refunds", "refunded", (F.col("refunded_orders") / F.col("placed")).alias("refund_rate"))


def product_gross_margin(order_feed: DataFrame, product_feed: DataFrame, item_feed: DataFrame) -> DataFrame:
    """Units, revenue, cost of goods and margin per variant, brand, store and currency.

    Unit costs are those of the variant's stock item today, taken to be in the order's
    currency.  A variant without a known cost keeps its row, with null cost and margin."""
    group = ["brand", "store", "currency", "variant_id"]
    sold = (_lines(current_orders(order_feed), ["variant_id", "price", "quantity"]).where("li.variant_id IS NOT NULL")
            .groupBy("brand", "store", "currency", F.col("li.variant_id").alias("variant_id"))
            .agg(F.sum("li.quantity").cast("bigint").alias("units"),
                 F.sum((money("li.price") * F.col("li.quantity")).cast(MONEY)).cast(MONEY).alias("revenue")))
    listed = (current_of(product_feed, PRODUCTS).select("id", F.explode(narrow("variants", ["id", "inventory_item_id"])).alias("v"))
              .where("v.id IS NOT NULL AND v.inventory_item_id IS NOT NULL"))
    items = listed.groupBy(F.col("v.id").alias("variant_id")).agg(
        F.min_by("v.inventory_item_id", F.struct(F.col("id").isNull(), "id", "v.inventory_item_id")).alias("item"))
    costs = (latest_row(select_feed(item_feed, INVENTORY_ITEMS), ["id"], [F.col("source_table").asc()])
             .select(F.col("id").alias("item"), money("cost").alias("unit_cost")))
    cost = (F.col("units") * F.col("unit_cost")).cast(MONEY)
    margin = (F.col("revenue") - F.col("cost")).cast(MONEY)
    return (sold.join(items.join(costs, "item"), "variant_id", "left").withColumn("cost", cost).withColumn("margin", margin)
            .select(*group, "units", "revenue", "cost", "margin",
                    F.when(F.col("revenue") != 0, F.col("margin").cast("double") / F.col("revenue").cast("double")).alias("margin_rate")))


def product_refund_rate(order_feed: DataFrame, refund_feed: DataFrame) -> DataFrame:
    """Units sold, units refunded and their ratio per product variant."""
    sold = (_lines(current_orders(order_feed), ["variant_id", "quantity"])
            .groupBy(F.col("li.variant_id").alias("variant_id"))
            .agg(F.sum("li.quantity").alias("sold")))
    r = current_refunds(refund_feed)
    pairs = F.transform("refund_line_items", lambda x: F.struct(
        x["quantity"].alias("quantity"), x["line_item"]["variant_id"].alias("variants")))
    rli = r.select(F.explode(pairs).alias("rli"))
    refunded = (rli.select(F.col("rli.quantity").alias("q"), F.explode("rli.variants").alias("variant_id"))
                .groupBy("variant_id").agg(F.sum("q").alias("refunded")))
    j = sold.join(refunded, "variant_id", "full_outer").where(F.col("variant_id").isNotNull())
    j = j.select("variant_id", F.coalesce("sold", F.lit(0)).cast("bigint").alias("units_sold"),
                 F.coalesce("refunded", F.lit(0)).cast("bigint").alias("units_refunded"))
    j = j.where((F.col("units_sold") > 0) | (F.col("units_refunded") > 0))
    rate = F.when(F.col("units_sold") != 0, F.col("units_refunded") / F.col("units_sold"))
    return j.withColumn("refund_rate", rate.cast("double"))


def missing_exchange_rates(order_feed: DataFrame, rates: DataFrame) -> DataFrame:
    """Currency-days that non-USD current orders need but the rate table lacks."""
    o = current_orders(order_feed).where(F.col("currency") != "USD")
    need = o.groupBy("currency", F.to_date("created_at").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"))
    have = rates.select(F.col("to_currency_code").alias("currency"),
                        F.col("date").alias("order_date")).distinct()
    return need.join(small_side(have), ["currency", "order_date"], "left_anti").select(
        "currency", "order_date", "orders")


def order_value_quantiles_approx(order_feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per brand, store and
    currency; ``accuracy`` bounds the rank error by 1/accuracy of the count."""
    o = current_orders(order_feed).withColumn("_v", F.col("total_price").cast("double"))
    q = F.percentile_approx("_v", [0.5, 0.9, 0.99], accuracy)
    agg = o.groupBy("brand", "store", "currency").agg(F.count("_v").alias("orders"), q.alias("_q"))
    return agg.where(F.col("orders") > 0).select(
        "brand", "store", "currency", "orders", F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def distinct_buyers_approx(order_feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Current orders and an estimate of distinct buyer emails per brand, store and month
    (HyperLogLog++ with relative standard deviation ``rsd``)."""
    o = current_orders(order_feed).withColumn("_email", F.lower(F.trim(F.col("email"))))
    email = F.when(F.col("_email") != "", F.col("_email"))
    return (o.groupBy("brand", "store", month_of("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct(email, rsd).cast("bigint").alias("buyers")))


def top_skus_approx(order_feed: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` SKUs by units sold per brand and store.  Units are summed exactly with
    map-side partial aggregation, which keeps every SKU's count within any tolerance."""
    lines = _lines(current_orders(order_feed), ["sku", "quantity"]).withColumn(
        "sku", F.trim(F.col("li.sku")))
    lines = lines.where(F.col("sku").isNotNull() & (F.col("sku") != ""))
    agg = lines.groupBy("brand", "store", "sku").agg(F.sum("li.quantity").cast("bigint").alias("units"))
    w = Window.partitionBy("brand", "store").orderBy(F.col("units").desc_nulls_last(), F.col("sku").asc())
    return (agg.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top)
            .select("brand", "store", "sku", "units"))
