"""Column expressions shared by the staging jobs (all built-in, JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shopstage.config import StageConfig

MONEY = DecimalType(38, 9)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Decimal text (``"12.50"``) to an exact decimal(38,9); strict, so bad text fails."""
    return _c(c).cast(MONEY)


def id_text(c: str | Column) -> Column:
    """An identifier rendered as text."""
    return _c(c).cast("string")


def with_sentinel(c: Column, sentinel: str) -> Column:
    """NULL replaced by a fixed marker so that key columns are never NULL."""
    return F.coalesce(c.cast("string"), F.lit(sentinel))


def shift_time(c: str | Column, cfg: StageConfig, table_column: str = "source_table") -> Column:
    """Add the raw table's fixed hour offset (no daylight saving) when conversion is on."""
    col = _c(c)
    if not cfg.timezone_conversion or not cfg.timezone_offsets:
        return col
    pairs = []
    for table, hours in sorted(cfg.timezone_offsets.items()):
        pairs += [F.lit(table), F.lit(int(hours))]
    hours = F.coalesce(F.create_map(*pairs)[F.col(table_column)], F.lit(0))
    return col + F.make_dt_interval(hours=hours)


def stamp_clock(cfg: StageConfig) -> Column:
    """The run's clock as a timestamp (``_last_updated``)."""
    return F.to_timestamp(F.lit(cfg.clock.strftime("%Y-%m-%d %H:%M:%S")))


# Store and currency codes with a fixed country name; any other value maps to itself.
STORE_COUNTRIES = {
    "Amazon.co.mx": "Mexico",
    "Amazon.ca": "Canada",
    "CAD": "Canada",
    "Amazon.co.uk": "United Kingdom",
    "UK": "United Kingdom",
    "Amazon.com": "United States",
    "USD": "United States",
    "US": "United States",
    "INR": "India",
}


def store_country(c: str | Column) -> Column:
    """Map a store or currency code to its country name; unknown codes pass through."""
    col = _c(c)
    expr = None
    for code, country in STORE_COUNTRIES.items():
        expr = (F.when(col == code, F.lit(country)) if expr is None
                else expr.when(col == code, F.lit(country)))
    return expr.otherwise(col)
