"""shopstage: stage raw storefront API exports into clean analytics tables on Spark.

The loader lands one raw table per brand, store and feed, with nested arrays, repeated
record versions and re-delivered batches. This package reads those feeds, keeps the
current version of every record, flattens the nested children, attaches daily exchange
rates, standardizes types, tags brand and store, and writes partitioned entity tables that
can be refreshed incrementally and checked for quality. Everything runs as DataFrame
plans so Catalyst prunes columns, pushes filters into the Parquet scan and picks join
strategies.
"""

from shopstage.config import StageConfig

__all__ = ["StageConfig"]
