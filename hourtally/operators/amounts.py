"""Hourly amount aggregates and the tables derived from them.

``sum_by_user_hour_system`` is the core aggregate: the amount each user moved
on each system in each Shanghai hour. The four *delta* projections are the
rows a batch appends to the dashboard tables (hour of day and day of month
only, one row per aggregate row, never merged). The *totals* regroup those
rows by calendar day, so they add up correctly across batches and months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.functions.fields import envelope, pad_user_id
from hourtally.functions.times import hour_key_from_number, hour_number
from hourtally.operators.ordering import global_position

AGG_COLUMNS = ("user_id", "hour_key", "system", "amount")

# The four dashboard tables, with the columns each one receives.
DELTA_TABLES = {
    "transaction_user_hour": ("user_id", "hour", "day", "amount"),
    "transaction_user_day": ("user_id", "day", "amount"),
    "transaction_user_system_hour": ("user_id", "hour", "day", "system", "amount"),
    "transaction_user_system_day": ("user_id", "day", "system", "amount"),
}


def sum_by_user_hour_system(items: DataFrame) -> DataFrame:
    """Sum item amounts per padded user, Shanghai hour and exact system.

    ``items`` has ``user_id`` (long), ``begintime`` (epoch ms), ``system`` and
    ``amount``. A null system is its own group, apart from the empty string.
    The aggregate runs as a partial hash aggregate before the shuffle, so a hot
    user's rows are combined on the map side; the key includes hour and
    system, which spreads even a user with a third of all rows over many
    reducers.

    Rows are grouped on numeric keys (user id, hour number) and the padded
    user key and ``yyyyMMddHH`` text are made once per group after the
    aggregate; both mappings are one-to-one, so the groups are the same and
    the shuffle carries two longs instead of two strings.
    """
    keyed = items.select("user_id", hour_number("begintime").alias("_hour"), "system", "amount")
    agg = keyed.groupBy("user_id", "_hour", "system").agg(F.sum("amount").alias("amount"))
    return agg.select(pad_user_id("user_id").alias("user_id"), hour_key_from_number("_hour").alias("hour_key"),
                      "system", "amount")


def repeated_records(messages: DataFrame) -> DataFrame:
    """The positions (topic, partition, offset) of records whose text an earlier position already holds.

    Texts are told apart by their SHA-256 digests, so none is shuffled.
    """
    place = ("topic", "partition", "offset")
    marked = messages.where("value IS NOT NULL").select(*place, F.sha2(F.col("value").cast("binary"), 256).alias("digest"))
    copied = (marked.groupBy("digest").agg(F.min(F.struct(*place)).alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("digest", "first"))
    return marked.join(copied, "digest").where(F.struct(*place) != F.col("first")).select(*place)


def sum_without_repeats(messages: DataFrame, items: DataFrame) -> DataFrame:
    """Sum like :func:`sum_by_user_hour_system`, counting each request text once.

    ``items`` carry the position (topic, partition, offset) of their record in
    ``messages``. Of the records with one text, the first by position counts in
    ``amount`` and all others in ``repeated_amount``.
    """
    repeats = repeated_records(messages).withColumn("repeat", F.lit(True))
    keyed = items.join(repeats, ["topic", "partition", "offset"], "left").select("user_id", hour_number("begintime").alias("_hour"), "system", "amount", "repeat")
    zero = F.lit(0).cast("bigint")
    agg = keyed.groupBy("user_id", "_hour", "system").agg(
        F.sum(F.when(F.col("repeat").isNull(), F.col("amount")).otherwise(zero)).alias("amount"),
        F.sum(F.when(F.col("repeat"), F.col("amount")).otherwise(zero)).alias("repeated_amount"))
    return agg.select(pad_user_id("user_id").alias("user_id"), hour_key_from_number("_hour").alias("hour_key"), "system", "amount", "repeated_amount")


def _with_day_parts(agg: DataFrame) -> DataFrame:
    return agg.select(
        "user_id", "hour_key", "system", "amount",
        F.substring("hour_key", 9, 2).alias("hour"),
        F.substring("hour_key", 7, 2).alias("day"),
        F.substring("hour_key", 1, 8).alias("day_key"))


def delta_rows(agg: DataFrame, table: str) -> DataFrame:
    """Rows one batch appends to a dashboard table: a projection, one per aggregate row."""
    return _with_day_parts(agg).select(*DELTA_TABLES[table])


def user_hour_deltas(agg: DataFrame) -> DataFrame:
    """Rows for ``transaction_user_hour``: user, hour of day, day of month, amount."""
    return delta_rows(agg, "transaction_user_hour")


def user_day_deltas(agg: DataFrame) -> DataFrame:
    """Rows for ``transaction_user_day``: user, day of month, amount."""
    return delta_rows(agg, "transaction_user_day")


def user_system_hour_deltas(agg: DataFrame) -> DataFrame:
    """Rows for ``transaction_user_system_hour``: user, hour, day of month, system, amount."""
    return delta_rows(agg, "transaction_user_system_hour")


def user_system_day_deltas(agg: DataFrame) -> DataFrame:
    """Rows for ``transaction_user_system_day``: user, day of month, system, amount."""
    return delta_rows(agg, "transaction_user_system_day")


def with_delta_keys(agg: DataFrame) -> DataFrame:
    """The aggregate with ``hour``, ``day`` (of month) and ``day_key`` (yyyyMMdd) added."""
    return _with_day_parts(agg)


# Grains of the totals: name, grouping columns.
TOTAL_GRAINS = {
    "user_hour": ("user_id", "day_key", "hour"),
    "user_day": ("user_id", "day_key"),
    "user_system_hour": ("user_id", "day_key", "hour", "system"),
    "user_system_day": ("user_id", "day_key", "system"),
}


def totals(rows: DataFrame, grain: str) -> DataFrame:
    """Total ``amount`` of rows carrying ``user_id``, ``day_key``, ``hour``, ``system`` at one grain."""
    cols = TOTAL_GRAINS[grain]
    return rows.groupBy(*cols).agg(F.sum("amount").alias("amount"))


def user_hour_totals(agg: DataFrame) -> DataFrame:
    """Total per user, calendar day and hour, across systems."""
    return totals(_with_day_parts(agg), "user_hour")


def user_day_totals(agg: DataFrame) -> DataFrame:
    """Total per user and calendar day."""
    return totals(_with_day_parts(agg), "user_day")


def user_system_hour_totals(agg: DataFrame) -> DataFrame:
    """Total per user, calendar day, hour and system."""
    return totals(_with_day_parts(agg), "user_system_hour")


def user_system_day_totals(agg: DataFrame) -> DataFrame:
    """Total per user, calendar day and system."""
    return totals(_with_day_parts(agg), "user_system_day")


def all_totals(rows: DataFrame) -> DataFrame:
    """All four grains in one pass with grouping sets.

    ``rows`` carry ``user_id``, ``day_key``, ``hour``, ``system`` and
    ``amount``. One aggregation with an Expand node computes every grain from
    a single scan; ``grouping_id`` tells a null system apart from
    a grain without a system column.

    A task holds up to four groups per row before the shuffle, so the rows are
    first cut into shares of bounded size. Each share has most of a user's
    rows, which combines them early; a user with very many is split.
    """
    cols = ("user_id", "day_key", "hour", "system")
    sets = [[F.col(c) for c in TOTAL_GRAINS[g]] for g in TOTAL_GRAINS]
    gid = F.grouping_id(*cols)
    # grouping_id bits follow ``cols``: a set bit marks a column the grain leaves out.
    g = F.col("_gid")
    grain = (F.when(g == 1, "user_hour").when(g == 3, "user_day")
              .when(g == 0, "user_system_hour").otherwise("user_system_day"))
    return (rows.select(*cols, "amount").hint("rebalance", "user_id").groupingSets(sets, *cols)
                .agg(F.sum("amount").alias("amount"), gid.alias("_gid"))
                .select(grain.alias("grain"), *cols, "amount"))


def numeric_user(user_key: str = "user_id"):
    """The numeric value of a padded user key (``00000000-5`` is -5)."""
    u = F.col(user_key)
    digits = F.substring_index(u, "-", -1).try_cast("decimal(38,0)")
    return F.when(F.instr(u, "-") > 0, -digits).otherwise(u.try_cast("decimal(38,0)"))


def order_by_key(agg: DataFrame) -> DataFrame:
    """Aggregate rows with ``position``: their 1-based place by numeric user, hour and system.

    A null system sorts first; names compare by Unicode code point.
    """
    keyed = agg.withColumn("_user_num", numeric_user("user_id"))
    order = [F.col("_user_num").asc_nulls_first(), F.col("hour_key").asc_nulls_first(),
             F.col("system").asc_nulls_first()]
    return global_position(keyed, order, "position").drop("_user_num")


def user_envelopes(agg: DataFrame) -> DataFrame:
    """Each user's aggregate rows as one dashboard envelope ``{data:[...]}``.

    Items are ``{"hour_key":...,"system":...,"amount":...}`` in compact JSON
    (a null system written as null), ordered by hour, then system with null
    first and names by code point. A user's envelope holds one item per
    (hour, system) row, so its size is bounded by hours times systems, not by
    the user's traffic.
    """
    item = F.struct(F.col("hour_key"), F.col("system").isNotNull().alias("_has"), F.col("system"),
                    F.to_json(F.struct("hour_key", "system", "amount"), {"ignoreNullFields": "false"})
                    .alias("_json"))
    per_user = agg.groupBy("user_id").agg(F.sort_array(F.collect_list(item)).alias("_items"))
    return per_user.select("user_id", envelope(F.transform("_items", lambda e: e["_json"])).alias("envelope"))
