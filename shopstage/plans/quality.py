"""Data checks on staged entity tables: not null, accepted values, unique keys, recency.

Each check is a DataFrame of its outcome, computed with one aggregation pass per table
(all not-null and accepted-value counts together) plus one grouping for uniqueness, so a
whole suite costs a few scans rather than one query per rule.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstage.plans.entities import ENTITIES, Entity

DEFAULT_NOW = datetime(2025, 7, 3, 0, 0, 0)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, failing_rows, passed)`` for each column: rows where it is NULL."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c}', c{i}" for i, c in enumerate(columns))
    out = agg.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, failing_rows)")
    return out.withColumn("passed", F.col("failing_rows") == 0)


def accepted_value_failures(df: DataFrame, entity: str, rules: dict[str, Iterable]) -> DataFrame:
    """``(entity, column_name, value, failing_rows)`` for each value outside its column's
    accepted list; NULL passes and the comparison is exact."""
    parts = []
    for column, values in rules.items():
        values = list(values)
        bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        parts.append(bad.groupBy(F.col(column).cast("string").alias("value"))
                     .agg(F.count(F.lit(1)).alias("failing_rows"))
                     .select(F.lit(entity).alias("entity"), F.lit(column).alias("column_name"),
                             "value", "failing_rows"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(df: DataFrame, entity: str, key: Sequence[str]) -> DataFrame:
    """``(entity, key_columns, duplicate_keys, rows_in_duplicates)``: key values (NULLs
    equal) held by more than one row."""
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return groups.agg(F.count(F.lit(1)).alias("duplicate_keys"),
                      F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_in_duplicates")
                      ).select(F.lit(entity).alias("entity"), F.lit(", ".join(key)).alias("key_columns"),
                               "duplicate_keys", "rows_in_duplicates")


def newest_value(df: DataFrame, entity: str, column: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """``(entity, column_name, newest, passed)``: the column's greatest value and whether
    it lies within one day before ``now``."""
    limit = F.lit((now - timedelta(days=1)).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return df.agg(F.max(column).alias("newest")).select(
        F.lit(entity).alias("entity"), F.lit(column).alias("column_name"), "newest",
        F.coalesce(F.col("newest") >= limit, F.lit(False)).alias("passed"))


def entity_checks(entity: Entity, df: DataFrame, brands: Sequence[str],
                  now: datetime = DEFAULT_NOW) -> DataFrame:
    """All declared checks of one staged table as ``(entity, check, column_name,
    failing_rows, passed)``.

    One grouping by the unique key carries every count: per key group the row count and
    the rows failing each not-null / accepted-value / recency rule, summed in a second,
    tiny aggregation.  The table is scanned once and shuffled once (after map-side
    partial aggregation), whatever the number of rules.
    """
    not_null = ("brand", "store") + tuple(c for c in entity.not_null if c not in ("brand", "store"))
    accepted = {"brand": tuple(brands), **entity.accepted}
    limit = F.lit((now - timedelta(days=1)).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    rules = [(f"nn{i}", "not_null", c, F.col(c).isNull()) for i, c in enumerate(not_null)]
    rules += [(f"av{i}", "accepted_values", c, F.col(c).isNotNull() & ~F.col(c).isin(*v))
              for i, (c, v) in enumerate(accepted.items())]
    if entity.recency:
        rules.append(("recent", "recency", entity.recency, F.col(entity.recency) >= limit))
    per_key = df.groupBy(*entity.unique_key).agg(
        F.count(F.lit(1)).alias("__n"), *[F.count_if(cond).alias(a) for a, _, _, cond in rules])
    totals = per_key.agg(
        *[F.sum(a).alias(a) for a, _, _, _ in rules],
        F.count_if(F.col("__n") > 1).alias("__dup_keys"),
        F.coalesce(F.sum(F.when(F.col("__n") > 1, F.col("__n"))), F.lit(0)).alias("__dup_rows"))
    rows = []
    for a, check, column, _ in rules:
        if check == "recency":
            rows.append(f"'recency', '{column}', CAST(coalesce({a}, 0) = 0 AS BIGINT), coalesce({a}, 0) > 0")
        else:
            rows.append(f"'{check}', '{column}', coalesce({a}, 0), coalesce({a}, 0) = 0")
    key = ", ".join(entity.unique_key)
    rows.append(f"'unique', '{key}', __dup_rows, __dup_keys = 0")
    stacked = totals.selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) AS (check, column_name, failing_rows, passed)")
    return stacked.select(F.lit(entity.name).alias("entity"), "check", "column_name",
                          F.col("failing_rows").cast("bigint").alias("failing_rows"), "passed")


def check_suite(build: Callable[[str], DataFrame], names: Iterable[str] | None = None,
                brands: Sequence[str] = ("B",), now: datetime = DEFAULT_NOW) -> DataFrame:
    """Run every declared check of the named entities; ``build(name)`` gives a table."""
    names = list(names) if names is not None else list(ENTITIES)
    parts = [entity_checks(ENTITIES[n], build(n), brands, now) for n in names]
    return reduce(DataFrame.unionByName, parts)


__all__ = ["accepted_value_failures", "check_suite", "duplicate_keys", "entity_checks",
           "newest_value", "null_counts"]
