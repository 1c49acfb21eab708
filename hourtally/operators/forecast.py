"""Forecasts of the amounts that each system moves in the hours of a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Days before the forecast day that it is based on.
HISTORY_DAYS = 14


def appended_amounts(items: DataFrame) -> DataFrame:
    """Sums per system, begin day, hour of day and append day: all that forecasts need.

    ``items`` carry ``system``, ``begin_day``, ``hour``, ``append_day`` and ``amount``. ``paid`` leaves refunds out. The result
    grows with the time covered and the number of systems, not with traffic.
    """
    return items.groupBy("system", "begin_day", "hour", "append_day").agg(
        F.sum("amount").alias("amount"), F.sum(F.greatest("amount", F.lit(0).cast("bigint"))).alias("paid"))


def forecast_days(sums: DataFrame, days: DataFrame, history: int = HISTORY_DAYS) -> DataFrame:
    """Forecast every hour of each of ``days`` (``day``) from what was appended before the day began.

    ``sums`` come from :func:`appended_amounts` and are read several times. Returns day, hour, system and ``expected`` for each system
    known by then: its mean amount a day, times the hour's share of all systems' payments. Single hours of
    one system vary too much to be repeated. Both look at the last ``history`` days, or at
    those since the first append if they are fewer. Later appends never change a forecast.
    """
    seen = sums.groupBy("system").agg(F.min("append_day").alias("seen"))
    last_day = days.agg(F.max("day")).scalar()
    known = (seen.where(F.col("seen") < last_day).select("system", F.explode(F.sequence(F.date_add("seen", 1), last_day)).alias("day"))
                 .join(days, "day", "left_semi"))
    # Each sum is dealt to the few days that may use it, so days and sums meet by equality only.
    from_day, until = F.date_add(F.greatest("begin_day", "append_day"), 1), F.date_add("begin_day", history)
    used = sums.where(from_day <= until).select("system", "hour", "amount", "paid", F.explode(F.sequence(from_day, until)).alias("day"))
    level = used.groupBy("day", "system").agg(F.sum("amount").alias("level"))
    shares = used.groupBy("day", "hour").agg(F.sum("paid").alias("paid"))
    shares = shares.withColumn("paid_in_all", F.sum("paid").over(Window.partitionBy("day")))
    same = (F.col("k.day") == F.col("l.day")) & F.col("k.system").eqNullSafe(F.col("l.system"))
    grid = (known.alias("k").join(level.alias("l"), same, "left")
                 .select("k.day", "k.system", "level", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).join(shares, ["day", "hour"], "left"))
    per_day = F.coalesce("level", F.lit(0)) / F.least(F.lit(history), F.datediff("day", sums.agg(F.min("append_day")).scalar()))
    # The window covers only days with payments; without any, all hours are alike.
    any_paid = F.max("paid_in_all").over(Window.partitionBy("day", "system"))
    share = F.when(any_paid > 0, F.coalesce("paid", F.lit(0)) / any_paid).otherwise(1 / 24)
    return grid.select("day", "hour", "system", (per_day * share).cast("double").alias("expected"))
