"""Raw tables kept as separate catalog tables, one per brand, store and feed.

Where the loader writes each raw table to the metastore instead of a combined feed file,
the feed is assembled here: the tables of a database whose lower-cased name matches the
feed's pattern (and none of its exclusions) are read and unioned by column name, each
row carrying its table's name in ``source_table``.  Tables that lack a column get NULLs
for it, nested fields included, so stores on older API versions union cleanly.
"""

from __future__ import annotations

import fnmatch
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstage.sources.feeds import PLATFORM, FeedSpec, normalize_load_metadata
from shopstage.sources.schemas import conform, empty_feed


def _like(pattern: str) -> str:
    """A SQL LIKE pattern as a shell-style pattern (``%`` any run, ``_`` any character)."""
    out = []
    for ch in pattern:
        out.append("*" if ch == "%" else "?" if ch == "_" else "[" + ch + "]" if ch in "[]*?" else ch)
    return "".join(out)


def matching_tables(names: list[str], spec: FeedSpec, platform: str = PLATFORM) -> list[str]:
    """The raw table names that belong to ``spec``, compared lower-cased.

    Names that differ only in case are refused: they stand for the same brand and store."""
    keep: dict[str, str] = {}
    for name in sorted(names):
        low = name.lower()
        if fnmatch.fnmatchcase(low, _like(spec.pattern(platform))) and not any(
                fnmatch.fnmatchcase(low, _like(p)) for p in spec.excludes(platform)):
            if low in keep:
                raise ValueError(f"raw tables differ only in letter case: {keep[low]}, {name}")
            keep[low] = name
    return list(keep.values())


def consolidate(tables: dict[str, DataFrame]) -> DataFrame:
    """Union raw tables by column name, tagging each row with its table name."""
    parts = [normalize_load_metadata(df).withColumn("source_table", F.lit(name))
             for name, df in sorted(tables.items())]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def catalog_feed(spark: SparkSession, spec: FeedSpec, schema: str | None = None, platform: str = PLATFORM) -> DataFrame:
    """The feed assembled from the catalog tables of ``schema`` (``schema`` or
    ``catalog.schema``; the current one when None), empty when no table matches."""
    names = [t.name for t in spark.catalog.listTables(schema) if not t.isTemporary or schema is None]
    chosen = matching_tables(names, spec, platform)
    if not chosen:
        return empty_feed(spark, spec.table)
    prefix = f"{schema}." if schema else ""
    return conform(consolidate({n: spark.table(f"{prefix}`{n}`") for n in chosen}), spec.table)
