"""Pieces every entity plan ends with: brand/store tags, rate, loader and run columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstage.config import StageConfig
from shopstage.functions.columns import stamp_clock
from shopstage.operators.rates import RATE, RATE_CODE
from shopstage.sources.feeds import LOADER_COLUMNS, brand_column, store_column


def finish(df: DataFrame, cfg: StageConfig, payload: Sequence[Column], *, rate: bool) -> DataFrame:
    """Project ``brand, store``, the payload, the rate pair, loader columns and run stamps."""
    cols = [brand_column(cfg).alias("brand"), store_column(cfg).alias("store"), *payload]
    if rate:
        cols += [F.col(RATE), F.col(RATE_CODE)]
    cols += [F.col(c) for c in LOADER_COLUMNS]
    cols += [stamp_clock(cfg).alias("_last_updated"), F.lit(cfg.run_id).alias("_run_id")]
    return df.select(*cols)


def fields(struct: str, names: Sequence[str], prefix: str | None = None, kinds: dict | None = None):
    """``struct.<name>`` as ``<prefix>_<name>`` columns, each passed through ``kinds[name]``."""
    prefix = struct if prefix is None else prefix
    kinds = kinds or {}
    out = []
    for n in names:
        c = F.col(f"{struct}.{n}")
        if n in kinds:
            c = kinds[n](c)
        out.append(c.alias(f"{prefix}_{n}"))
    return out
