"""Ranks over a whole DataFrame without funnelling it through one task.

A window with no PARTITION BY sorts every row in a single task.  Here the distinct values
(with their counts) are range-partitioned, each partition computes prefix counts of its
own contiguous value range, and the per-partition totals (one row per partition) give
each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstage.session import shared_dir


def _order(c: Column, ascending: bool) -> Column:
    return c.asc_nulls_first() if ascending else c.desc_nulls_last()


def global_rank(df: DataFrame, value: str, name: str, ascending: bool = True) -> DataFrame:
    """Add ``name``: SQL ``RANK()`` of ``value`` over all rows of ``df`` (ties share the
    lowest rank)."""
    shared_dir(df.sparkSession)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    ranged = (counts.repartitionByRange(_order(F.col(value), ascending))
              .withColumn("__part", F.spark_partition_id()))
    # Pin the partition assignment: the steps below read it twice.
    ranged = ranged.checkpoint(eager=True)
    totals = ranged.groupBy("__part").agg(F.sum("__n").alias("__pn"))
    before_part = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__part", F.coalesce(F.sum("__pn").over(before_part), F.lit(0)).alias("__off"))
    before_value = (Window.partitionBy("__part").orderBy(_order(F.col(value), ascending))
                    .rowsBetween(Window.unboundedPreceding, -1))
    ranks = (ranged.withColumn("__before", F.coalesce(F.sum("__n").over(before_value), F.lit(0)))
             .join(F.broadcast(offsets), "__part")
             .select(F.col(value).alias("__value"),
                     (F.col("__off") + F.col("__before") + 1).cast("bigint").alias(name)))
    joined = df.join(ranks, df[value].eqNullSafe(ranks["__value"]), "inner")
    return joined.drop("__value")
