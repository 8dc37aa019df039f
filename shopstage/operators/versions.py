"""Choosing record versions.

The loader re-fetches records, so a record id appears once per load batch that saw it,
and re-delivered batches repeat rows exactly.  Rules that keep one row per key are
windows filtered to the first row; Spark then inserts a partial group limit before the
shuffle, so however many versions or copies a key has, each map task sends at most one.
Rules that keep every row of the chosen runtime (ties and copies included) find that
runtime with an aggregation (partially aggregated map-side) and keep the matching rows
with a semi-join on key and runtime, which adaptive execution splits when one key holds a
large share of the rows; a window would put all of that key's rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstage.sources.feeds import BATCH_ID, RUNTIME

_RANK = "__version_rank"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def _keyed(df: DataFrame, keys: Sequence[str | Column]) -> tuple[DataFrame, list[str]]:
    """``df`` with each key as a plain column ``__k<i>`` (keys may be expressions)."""
    names = [f"__k{i}" for i in range(len(keys))]
    return df.withColumns({n: k for n, k in zip(names, _cols(keys))}), names


def _rows_matching(df: DataFrame, names: list[str], chosen: DataFrame, match: list[str]) -> DataFrame:
    """Rows of ``df`` whose key and ``match`` columns equal (NULLs equal) a row of ``chosen``.

    The narrow chosen keys are hashed, so the wide nested rows stream past them unsorted."""
    cols = names + match
    other = chosen.select(*[F.col(c).alias(f"__m_{c}") for c in cols])
    cond = [df[c].eqNullSafe(other[f"__m_{c}"]) for c in cols]
    return df.join(other.hint("shuffle_hash"), cond, "left_semi").drop(*names)


def latest_version(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """All rows of each key's greatest runtime: ties and exact repeats survive."""
    keyed, names = _keyed(df, keys)
    newest = keyed.groupBy(*names).agg(F.max(RUNTIME).alias(RUNTIME))
    return _rows_matching(keyed, names, newest, [RUNTIME])


def earliest_version(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """All rows of each key's smallest runtime and, within it, greatest batch id."""
    keyed, names = _keyed(df, keys)
    first = keyed.groupBy(*names).agg(F.min(RUNTIME).alias(RUNTIME))
    first_rows = _rows_matching(keyed, names, first, [RUNTIME])
    keyed2, names2 = _keyed(first_rows, keys)
    top_batch = keyed2.groupBy(*names2).agg(F.max(BATCH_ID).alias(BATCH_ID))
    return _rows_matching(keyed2, names2, top_batch, [BATCH_ID])


def latest_row(
    df: DataFrame, keys: Sequence[str | Column], tie_breakers: Sequence[Column] = ()
) -> DataFrame:
    """Exactly one row per key: greatest runtime, then greatest batch id, then tie_breakers.

    Rows equal in source table, id and batch id are copies, so after the batch id the
    remaining ties only choose between equal rows or between child elements.
    """
    order = [F.col(RUNTIME).desc(), F.col(BATCH_ID).desc(), *tie_breakers]
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def current_rows(df: DataFrame, keys: Sequence[str] = ("source_table", "id")) -> DataFrame:
    """The current version of each record: one row per key."""
    return latest_row(df, keys)


def sequence_children(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], name: str = "_seq_id"
) -> DataFrame:
    """Number the rows of each key 1..n in ``order`` (then by every column).

    Exact copies are counted, not carried: rows are grouped on all columns (copies
    collapse map-side), each distinct row gets the running count of the rows before it
    in its key, and its copies are regenerated with consecutive numbers.  So a key whose
    rows are mostly copies of a few rows is numbered without gathering the copies in one
    task.
    """
    # As one struct, a wide row is copied whole by the steps between, not column by column.
    rows = df.select(F.struct(*[F.col(c) for c in df.columns]).alias("__row"))
    counted = rows.groupBy("__row").agg(F.count(F.lit(1)).alias("__copies")).select("__row", "__copies", "__row.*")
    before = (Window.partitionBy(*_cols(keys)).orderBy(*order, F.col("__row").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, -1))
    offset = F.coalesce(F.sum("__copies").over(before), F.lit(0))
    numbered = counted.withColumn("__offset", offset)
    first = (F.col("__offset") + 1).cast("bigint")
    last = (F.col("__offset") + F.col("__copies")).cast("bigint")
    return numbered.select("__row", F.explode(F.sequence(first, last)).alias(name)).select("__row.*", name)
