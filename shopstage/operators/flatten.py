"""Flattening nested arrays.

Raw rows keep the API's nesting; even one-to-one objects (an address, a customer) are
arrays.  An outer unnest keeps a parent whose array is NULL or empty as one row with NULL
element fields; unnesting several sibling arrays gives their cross product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unnest_outer(df: DataFrame, array: str | Column, alias: str, fields: Sequence[str] = ()) -> DataFrame:
    """One row per element of ``array`` (kept as struct column ``alias``).

    With ``fields``, an ``array`` given by name is first narrowed to them, so that unused
    nested collections are neither read nor copied into each element's row."""
    source = narrow(array, fields) if fields else F.col(array) if isinstance(array, str) else array
    return df.select("*", F.explode_outer(source).alias(alias))


def unnest_outer_pos(df: DataFrame, array: str | Column, alias: str) -> DataFrame:
    """Like unnest_outer, also keeping the element's 0-based position as ``<alias>_pos``."""
    source = F.col(array) if isinstance(array, str) else array
    return df.select("*", F.posexplode_outer(source).alias(f"{alias}_pos", alias))


def unnest_inner(df: DataFrame, array: str | Column, alias: str) -> DataFrame:
    """One row per element; parents with no elements are dropped."""
    source = F.col(array) if isinstance(array, str) else array
    return df.select("*", F.explode(source).alias(alias))


def flatten_money_set(df: DataFrame, money_set: str | Column, prefix: str) -> DataFrame:
    """Unnest a money set into ``<prefix>_shop`` and ``<prefix>_presentment`` structs.

    A money set is an array of one struct holding a shop-currency and a buyer-currency
    array of ``{amount, currency_code}``.
    """
    df = unnest_outer(df, money_set, f"{prefix}__set")
    df = unnest_outer(df, F.col(f"{prefix}__set.shop_money"), f"{prefix}_shop")
    df = unnest_outer(df, F.col(f"{prefix}__set.presentment_money"), f"{prefix}_presentment")
    return df.drop(f"{prefix}__set")


def narrow(array: str, fields: Sequence[str], source_fields: Sequence[str] | None = None) -> Column:
    """``array`` reduced to the named struct fields (``array<struct<fields>>``).

    Reading ``array.field`` lets the Parquet scan skip every other nested field, so a
    report that needs two fields of a wide child collection neither reads nor shuffles the
    rest.  ``source_fields`` gives nested paths when the output names differ (for example
    ``tax_lines.price`` under a line array, flattened one level).
    """
    sources = source_fields or fields
    parts = []
    for name, src in zip(fields, sources):
        if "." in src:
            inner, field = src.split(".", 1)
            nested = F.col(f"{array}.{inner}")
            c = F.flatten(F.filter(nested, lambda a: a.isNotNull()))[field]
        else:
            c = F.col(f"{array}.{src}")
        parts.append(c.alias(name))
    return F.arrays_zip(*parts)
