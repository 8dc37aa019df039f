"""Attaching daily exchange rates.

Rows are matched to the rate table on the day of a time column and their currency equal
to ``to_currency_code``.  Amounts are not converted: a row gains the matched rate
(``exchange_currency_rate``, 1 without a match) and the rate's base currency
(``exchange_currency_code``, the row's own currency without a match).  Every matching
rate row yields its own output row, as a plain left join does.

The rate table holds one row per currency pair and day, so it stays small however large
the feeds grow.  It is broadcast only after its row count has been checked against
``StageConfig.broadcast_rate_rows``; a larger table is joined with a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstage.config import StageConfig
from shopstage.functions.columns import MONEY
from shopstage.sources.feeds import RATES_TABLE, read_table

RATE = "exchange_currency_rate"
RATE_CODE = "exchange_currency_code"


class RateTable:
    """A rate DataFrame with a once-computed decision on how to join it."""

    def __init__(self, rates: DataFrame, cfg: StageConfig):
        self.df = rates.select(
            F.col("date").alias("__rate_day"),
            F.col("from_currency_code").alias("__rate_from"),
            F.col("to_currency_code").alias("__rate_to"),
            F.col("value").cast(MONEY).alias("__rate_value"),
        )
        self.cfg = cfg
        self._broadcastable: bool | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, cfg: StageConfig) -> RateTable:
        return cls(read_table(spark, data_dir, RATES_TABLE), cfg)

    @property
    def broadcastable(self) -> bool:
        if self._broadcastable is None:
            self._broadcastable = self.df.count() <= self.cfg.broadcast_rate_rows
        return self._broadcastable

    def _side(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.broadcastable else df

    def one_per_day(self) -> DataFrame:
        """One rate per currency and day (smallest base currency), for jobs that must not
        multiply rows; repeated rate rows agree, so only the base currency is chosen."""
        best = F.min(F.struct("__rate_from", "__rate_value"))
        return (self.df.groupBy("__rate_to", "__rate_day").agg(best.alias("__r"))
                .select("__rate_day", "__rate_to", F.col("__r.__rate_from").alias("__rate_from"),
                        F.col("__r.__rate_value").alias("__rate_value")))


def attach_exchange_rate(
    df: DataFrame,
    rates: RateTable | None,
    time_col: Column,
    currency_col: Column,
    *,
    one_match: bool = False,
) -> DataFrame:
    """Add ``exchange_currency_rate`` and ``exchange_currency_code`` to ``df``."""
    if rates is None or not rates.cfg.currency_conversion:
        return df.withColumns({RATE: F.lit(1).cast(MONEY), RATE_CODE: currency_col})
    side = rates.one_per_day() if one_match else rates.df
    keyed = df.withColumns({"__rate_key_day": F.to_date(time_col), "__rate_key_cur": currency_col})
    cond = [keyed["__rate_key_cur"] == side["__rate_to"], keyed["__rate_key_day"] == side["__rate_day"]]
    joined = keyed.join(rates._side(side), cond, "left")
    return joined.withColumns({
        RATE: F.coalesce(F.col("__rate_value"), F.lit(1).cast(MONEY)),
        RATE_CODE: F.coalesce(F.col("__rate_from"), F.col("__rate_key_cur")),
    }).drop("__rate_key_day", "__rate_key_cur", "__rate_day", "__rate_from", "__rate_to", "__rate_value")
