"""Corrections that producers send for single records, and what they change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.functions.times import hour_number
from hourtally.operators.requests import decode_requests, valid_requests

PLACE = ("topic", "partition", "offset")


def newest_corrections(corrections: DataFrame) -> DataFrame:
    """The text of the highest revision of each record, null if that one is empty: (place, revision, corrected)."""
    newest = F.max_by(F.struct("revision", "value"), "revision")
    return corrections.groupBy(*PLACE).agg(newest.alias("_newest")).select(
        *PLACE, F.col("_newest.revision").alias("revision"), F.col("_newest.value").alias("corrected"))


def replay_rejected(rejected: DataFrame, corrections: DataFrame) -> DataFrame:
    """Decode rejected records again in their corrected form.

    Returns one row per record of ``rejected`` (place and ``reason``) with the
    fields of the corrected request, ``revision`` and ``new_reason``: why the corrected text is
    rejected, null if it is valid. A record without a correction keeps its reason.
    """
    matched = rejected.select(*PLACE, F.col("reason").alias("old_reason")).join(newest_corrections(corrections), list(PLACE), "left")
    decoded = decode_requests(matched, "corrected", keep=(*PLACE, "old_reason", "revision"))
    again = F.when(F.col("revision").isNull(), F.col("old_reason")).otherwise(F.col("reason"))
    return decoded.withColumn("new_reason", again).drop("reason").withColumnRenamed("old_reason", "reason")


def restate_valid(messages: DataFrame, newest: DataFrame) -> DataFrame:
    """What changes when corrected texts replace records that were valid before.

    ``newest`` comes from :func:`newest_corrections`. Returns one row per record, user, hour and
    system that the old or the new text names: place, ``revision``, ``user_id``, ``hour`` (its number), ``system`` and ``amount``,
    new minus old, which may be 0. A new text that is rejected adds nothing. Records without a correction, and
    those rejected before, give no rows.
    """
    matched = messages.select(*PLACE, "value").join(newest, list(PLACE))
    old = valid_requests(decode_requests(matched, keep=(*PLACE, "revision", "corrected")))
    old = old.select(*PLACE, "revision", "corrected", F.struct("user_id", "begintime", "items").alias("old"))
    new = decode_requests(old, "corrected", keep=(*PLACE, "revision", "old"))
    added = F.when(F.col("reason").isNull(), F.transform("items", lambda i: F.struct(
        F.col("user_id").alias("user_id"), F.col("begintime").alias("begintime"), i["system"].alias("system"), i["amount"].alias("amount"))))
    taken = F.transform("old.items", lambda i: F.struct(
        F.col("old.user_id").alias("user_id"), F.col("old.begintime").alias("begintime"), i["system"].alias("system"), (-i["amount"]).alias("amount")))
    changes = new.select(*PLACE, "revision", F.explode(F.concat(taken, F.coalesce(added, F.slice(taken, 1, 0)))).alias("item"))
    return (changes.groupBy(*PLACE, "revision", "item.user_id", hour_number("item.begintime").alias("hour"), "item.system")
                   .agg(F.sum("item.amount").alias("amount")))
