"""Product recommendations from a matrix factorisation of what customers bought."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstage.operators.flatten import narrow
from shopstage.operators.joins import small_side
from shopstage.operators.ranking import global_rank
from shopstage.plans.analytics.current import current_orders
from shopstage.plans.analytics.customers import customer_of
from shopstage.session import shared_dir, stored


def purchases(order_feed: DataFrame) -> DataFrame:
    """``(customer_id, order_key, created_at, product_id)`` of each product line in current orders."""
    orders = customer_of(current_orders(order_feed))
    lines = orders.select("customer_id", F.struct("id", "source_table").alias("order_key"), "created_at",
                          F.explode(narrow("line_items", ["product_id"])).alias("line"))
    return lines.select("customer_id", "order_key", "created_at", F.col("line.product_id").alias("product_id")).where("product_id IS NOT NULL")


def _numbered(bought: DataFrame, column: str, name: str) -> DataFrame:
    """The distinct values of ``column``, numbered from 1 as the factorisation needs them."""
    ranked = global_rank(bought.select(column).distinct(), column, name)
    return stored(ranked.withColumn(name, F.col(name).cast("int")), "numbered")


def recommend(bought: DataFrame, top: int = 10, rank: int = 10, iterations: int = 10,
              regularization: float = 0.1, confidence: float = 1.0, seed: int = 17) -> DataFrame:
    """``(customer_id, rank, product_id, score)``: up to ``top`` products per customer that
    they have not bought, by learned interest.

    Every product bought more often by a customer weighs more.  A customer who bought many
    products needs as many more candidates, so customers are served in classes of at most
    twice the number of bought products.  Scores are rounded, and ties go to the smaller
    product id.  Customers and products may number up to two billion each.
    """
    shared_dir(bought.sparkSession)
    counts = stored(bought.groupBy("customer_id", "product_id").agg(F.countDistinct("order_key").cast("float").alias("times")), "bought")
    customers, products = _numbered(counts, "customer_id", "customer"), _numbered(counts, "product_id", "product")
    ratings = stored(counts.join(customers, "customer_id").join(small_side(products), "product_id")
                     .select("customer", "product", "times").repartition("customer").sortWithinPartitions("customer", "product"), "ratings")
    n_products = products.count()
    if not n_products:
        return bought.sparkSession.createDataFrame([], "customer_id bigint, rank bigint, product_id bigint, score double")
    blocks = min(1000, 4 + ratings.count() // 1_000_000)
    model = ALS(rank=rank, maxIter=iterations, regParam=regularization, alpha=confidence, implicitPrefs=True, seed=seed,
                numUserBlocks=blocks, numItemBlocks=blocks, userCol="customer", itemCol="product", ratingCol="times").fit(ratings)
    sizes = stored(ratings.groupBy("customer").agg(F.count("*").alias("n")), "bought-products")
    most, least, found = sizes.agg(F.max("n")).first()[0], 0, None
    while least < most:
        bound = max(16, 2 * least)
        served = model.recommendForUserSubset(sizes.where(F.col("n").between(least + 1, bound)), min(top + bound, n_products))
        found, least = served if found is None else found.unionByName(served), bound
    scored = found.select("customer", F.explode("recommendations").alias("r")).select(
        "customer", F.col("r.product").alias("product"), F.round(F.col("r.rating").cast("double"), 5).alias("score"))
    unbought = scored.join(ratings, ["customer", "product"], "left_anti").join(small_side(products), "product")
    best = Window.partitionBy("customer").orderBy(F.col("score").desc(), "product_id")
    ranked = unbought.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= top)
    return ranked.join(customers, "customer").select("customer_id", "rank", "product_id", "score")


def hit_rates(bought: DataFrame, top: int = 10) -> DataFrame:
    """How often recommendations learned without each customer's latest order contain a
    product newly bought in it, beside the ``top`` best sellers and random products.

    One row: ``customers`` (with two or more orders), ``recommended``, ``best_sellers`` and
    ``random`` (the expected rate), each a share of those customers."""
    latest = bought.groupBy("customer_id").agg(
        F.max(F.struct("created_at", "order_key")).alias("latest"), F.min(F.struct("created_at", "order_key")).alias("first"))
    known = stored(bought.join(latest.where("latest != first"), "customer_id", "left")
                   .withColumn("held_out", F.coalesce(F.struct("created_at", "order_key") == F.col("latest"), F.lit(False)))
                   .select("customer_id", "order_key", "created_at", "product_id", "held_out"), "held-out")
    before = known.where("NOT held_out")
    new = stored(known.where("held_out").select("customer_id", "product_id").distinct()
                 .join(before, ["customer_id", "product_id"], "left_anti"), "newly-bought")
    sellers = before.groupBy("product_id").agg(F.count("*").alias("n"))
    best = sellers.orderBy(F.desc("n"), "product_id").limit(top)
    customers, n_products = known.where("held_out").select("customer_id").distinct().count(), max(sellers.count(), 1)

    def share(hits: DataFrame) -> float:
        return hits.select("customer_id").distinct().count() / max(customers, 1)

    # The chance that none of a customer's new products is among the drawn ones.
    missed = F.pow(F.lit(max(0.0, 1 - top / n_products)), F.count("*"))
    by_chance = new.groupBy("customer_id").agg((1 - missed).alias("p")).agg(F.coalesce(F.sum("p"), F.lit(0.0))).first()[0]
    rates = (customers, share(new.join(recommend(before, top), ["customer_id", "product_id"], "left_semi")),
             share(new.join(F.broadcast(best), "product_id", "left_semi")), by_chance / max(customers, 1))
    return bought.sparkSession.createDataFrame([rates], "customers bigint, recommended double, best_sellers double, random double")
