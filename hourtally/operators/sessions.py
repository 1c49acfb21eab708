"""Visits of users: requests that follow each other closely, and how many users are online at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourtally.functions.times import MAX_REPORT_MS, MS_PER_HOUR, floor_div, hour_key_from_number, hour_number

# A longer pause than this (milliseconds) ends a session.
PAUSE_MS = 1_800_000


def visits(valid: DataFrame) -> DataFrame:
    """Each user's requests summed per slot of ``PAUSE_MS``: user_id, slot, start, end, requests, amount.

    Two requests that begin in one slot can't be further apart than the pause, so
    they always share a session. A user has at most 48 slots a day, however many
    requests they send, and the sums are combined before the shuffle. An
    ``endtime`` that is null or before ``begintime`` counts as ``begintime``.
    """
    end = F.greatest(F.col("begintime"), F.coalesce("endtime", "begintime"))
    amount = F.aggregate("items", F.lit(0).cast("bigint"), lambda total, item: total + item["amount"])
    requests = valid.select("user_id", floor_div(F.col("begintime"), PAUSE_MS).alias("slot"), "begintime", end.alias("end"), amount.alias("amount"))
    return requests.groupBy("user_id", "slot").agg(F.min("begintime").alias("start"), F.max("end").alias("end"),
                                                   F.count(F.lit(1)).alias("requests"), F.sum("amount").alias("amount"))


def sessions(visited: DataFrame) -> DataFrame:
    """Join :func:`visits` into sessions: one starts more than ``PAUSE_MS`` after all that the user did before has ended."""
    by_time = Window.partitionBy("user_id").orderBy("slot")
    ended = F.max("end").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(ended.isNull() | (F.col("start") - PAUSE_MS > ended), 1).otherwise(0)
    numbered = visited.withColumn("opens", opens).withColumn("session", F.sum("opens").over(by_time))
    return numbered.groupBy("user_id", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("requests").alias("requests"), F.sum("amount").alias("amount")).drop("session")


def _hour_start(number: Column) -> Column:
    """First millisecond of an hour, by its number from ``hour_number``."""
    return number * MS_PER_HOUR - 8 * MS_PER_HOUR


def peak_online(visited: DataFrame) -> DataFrame:
    """The largest number of users online at one millisecond of each hour, and the first such millisecond.

    Hours in which no request begins are left out. Every session adds one at its
    start and takes one off after its end. Changes are summed per
    millisecond and per hour first: an hour starts from the sum of all hours before it, so
    each is counted by itself. The running sum over hours has one row an hour.
    """
    online = sessions(visited)
    after = F.least(F.col("session_end"), F.lit(MAX_REPORT_MS)) + 1
    change = F.explode(F.array(F.struct(F.col("session_start").alias("at"), F.lit(1).alias("users")),
                               F.struct(after.alias("at"), F.lit(-1).alias("users")))).alias("change")
    changes = online.select(change).select(hour_number("change.at").alias("hour"), "change.at", "change.users")
    begun = visited.select(hour_number("start").alias("hour")).distinct().select("hour", F.lit(True).alias("begun"))
    hours = changes.groupBy("hour").agg(F.sum("users").alias("users")).join(begun, "hour", "full")
    before = F.sum("users").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    opening = (hours.withColumn("before", F.coalesce(before, F.lit(0))).where("begun")
                    .select("hour", _hour_start(F.col("hour")).alias("at"), F.col("before").alias("users")))
    moments = (changes.join(begun, "hour", "left_semi").unionByName(opening)
                      .groupBy("hour", "at").agg(F.sum("users").alias("users")))
    counted = moments.withColumn("online", F.sum("users").over(Window.partitionBy("hour").orderBy("at")))
    peak = counted.groupBy("hour").agg(F.max(F.struct("online", (-F.col("at")).alias("earliest"))).alias("peak"))
    return peak.select(hour_key_from_number("hour").alias("hour_key"), F.col("peak.online").alias("peak_users"),
                       (-F.col("peak.earliest")).alias("peak_at"))
