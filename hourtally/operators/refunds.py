"""Refunds compared with what the user has paid before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourtally.functions.times import hour_number


def uncovered_refunds(items: DataFrame) -> DataFrame:
    """Refunds (items of negative amount) after which a user has got back more than they have paid to the system.

    Adds ``paid`` and ``refunded``: the sums of all positive and of all negative
    amounts, without their sign, of the same user and system up to the refund's
    ``begintime``, items of the same time included. A null system counts as a system.

    Items are summed per moment before anything is ordered, and every hour is
    ordered by itself from the sums of the hours before it. So one task gets at most the
    moments of one hour, however busy a user is. ``items`` are read twice.
    """
    zero = F.lit(0).cast("bigint")
    amount = F.col("amount")
    moments = (items.withColumn("hour", hour_number("begintime")).groupBy("user_id", "system", "hour", "begintime")
                    .agg(F.sum(F.greatest(amount, zero)).alias("in"), F.sum(-F.least(amount, zero)).alias("out")))
    earlier = Window.partitionBy("user_id", "system").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (moments.groupBy("user_id", "system", "hour").agg(F.sum("in").alias("in"), F.sum("out").alias("out"))
                    .select("user_id", "system", "hour", F.lit(None).cast("bigint").alias("begintime"),
                            F.coalesce(F.sum("in").over(earlier), zero).alias("in"), F.coalesce(F.sum("out").over(earlier), zero).alias("out")))
    # The row without a time holds the sums of earlier hours and comes first.
    within = Window.partitionBy("user_id", "system", "hour").orderBy(F.col("begintime").asc_nulls_first())
    sums = moments.unionByName(hours).select("user_id", "system", "begintime", F.sum("in").over(within).alias("paid"),
                                             F.sum("out").over(within).alias("refunded"))
    short = sums.where("begintime IS NOT NULL AND refunded > paid").alias("short")
    refunds = items.where("amount < 0").alias("item")
    same = [F.col(f"item.{c}").eqNullSafe(F.col(f"short.{c}")) for c in ("user_id", "system", "begintime")]
    return refunds.join(short, same).select("item.*", "short.paid", "short.refunded")
