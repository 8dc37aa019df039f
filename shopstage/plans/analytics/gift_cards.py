"""What stores owe on gift cards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstage.functions.columns import MONEY, money
from shopstage.plans.analytics.current import tagged
from shopstage.sources.feeds import BATCH_ID, GIFT_CARDS, RUNTIME, select_feed


def gift_card_liability(gift_card_feed: DataFrame, through: date = date(2025, 7, 2)) -> DataFrame:
    """Balance and number of outstanding gift cards per brand, store, currency and day.

    A card has each day the state of its last version until that day's end, and counts while
    its balance is positive and it is neither disabled nor expired.  Each state adds its
    balance on its first day and takes it off after its last one; a day's liability is the
    sum of all changes until then, so no card is repeated for the days that it lasts.  Days
    run from a store's first version in that currency to ``through``.
    """
    rows = tagged(select_feed(gift_card_feed, GIFT_CARDS)).withColumn("day", F.to_date("updated_at"))
    group = ["brand", "store", "currency"]
    state = F.struct("currency", F.coalesce(money("balance"), F.lit(0)).cast(MONEY).alias("balance"),
                     F.to_date("disabled_at").alias("disabled"), F.col("expires_on").alias("expires"))
    states = rows.groupBy("brand", "store", "source_table", "id", "day").agg(
        F.max_by(state, F.struct("updated_at", RUNTIME, BATCH_ID)).alias("s"))
    following = F.lead("day").over(Window.partitionBy("source_table", "id").orderBy("day"))
    # The first day on which a state no longer counts; null if it never ends.
    ends = states.withColumn("end", F.least(following, F.col("s.disabled"), F.date_add("s.expires", 1)))
    counted = ends.where((F.col("s.balance") > 0) & (F.col("end").isNull() | (F.col("end") > F.col("day"))))
    change = F.array(F.struct(F.col("day"), F.col("s.balance").alias("amount"), F.lit(1).alias("cards")),
                     F.struct(F.col("end").alias("day"), (-F.col("s.balance")).cast(MONEY).alias("amount"), F.lit(-1).alias("cards")))
    changes = (counted.select("brand", "store", F.col("s.currency").alias("currency"), F.inline(change))
               .groupBy(*group, "day").agg(F.sum("amount").alias("amount"), F.sum("cards").alias("cards")))
    days = (rows.groupBy(*group).agg(F.min("day").alias("first")).where(F.col("first") <= F.lit(through))
            .select(*group, F.explode(F.sequence("first", F.lit(through))).alias("day")))
    so_far = Window.partitionBy(*group).orderBy("day")
    return days.join(changes, [*group, "day"], "left").select(
        *group, "day", F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast(MONEY).alias("liability"),
        F.coalesce(F.sum("cards").over(so_far), F.lit(0)).cast("bigint").alias("cards"))
