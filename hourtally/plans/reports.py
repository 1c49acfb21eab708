"""Dashboard and data-quality reports over the transaction topic."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hourtally.functions.fields import pad_user_id
from hourtally.functions.times import hour_key, hour_key_from_number, hour_number, local_date_from_millis, week_label, ymd_key
from hourtally.operators import amounts as A
from hourtally.operators import refunds
from hourtally.operators import requests as R
from hourtally.operators import sessions as S
from hourtally.operators.words import window_start
from hourtally.plans import transactions as T
from hourtally.session import checkpoint_root


@F.pandas_udf(StringType())
def canonical_system(names: pd.Series) -> pd.Series:
    """NFC form, outer white space removed, Unicode lower case."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def system_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """System names the exact grouping splits though they differ only in case, outer spaces or Unicode form.

    Items are first reduced to one row per raw name, so the normalizing
    function runs once per distinct name, never per item.
    """
    items = T.explode_items(spark, data_dir).where(F.col("system").isNotNull())
    per_raw = items.groupBy("system").agg(F.count(F.lit(1)).alias("items"), F.sum("amount").alias("amount"))
    canon = per_raw.withColumn("canonical", canonical_system("system"))
    return (canon.groupBy("canonical")
                 .agg(F.count(F.lit(1)).cast("int").alias("variants"), F.sum("items").alias("items"),
                      F.sum("amount").alias("amount"))
                 .where(F.col("variants") >= 2))


def day_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where one day-of-month value merges different months for a user."""
    agg = T.sum_by_user_hour_system(spark, data_dir)
    rows = agg.select("user_id", F.substring("hour_key", 7, 2).alias("day"),
                      F.substring("hour_key", 1, 8).alias("day_key"), "amount")
    return (rows.groupBy("user_id", "day")
                .agg(F.count_distinct("day_key").cast("int").alias("months"), F.sum("amount").alias("amount"),
                     F.min("day_key").alias("first_day_key"), F.max("day_key").alias("last_day_key"))
                .where(F.col("months") >= 2))


def unknown_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unexpected JSON keys per level (request or item), with the number of records carrying each."""
    msgs = T.messages(spark, data_dir)
    parsed = F.from_json(F.col("value"), "variant", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    obj = F.try_variant_get(parsed, "$", "map<string,variant>")
    elems = F.try_variant_get(obj.getItem("data"), "$", "array<variant>")
    item_keys = F.flatten(F.transform(
        elems, lambda x: F.coalesce(F.map_keys(F.try_variant_get(x, "$", "map<string,variant>")),
                                    F.array().cast("array<string>"))))
    per_record = msgs.select(
        F.array_distinct(F.filter(F.map_keys(obj), lambda k: ~k.isin(*R.REQUEST_KEYS))).alias("req"),
        F.array_distinct(F.filter(item_keys, lambda k: ~k.isin(*R.ITEM_KEYS))).alias("item"))
    req = per_record.select(F.lit("request").alias("level"), F.explode("req").alias("key"))
    item = per_record.select(F.lit("item").alias("level"), F.explode("item").alias("key"))
    return req.unionByName(item).groupBy("level", "key").agg(F.count(F.lit(1)).alias("records"))


def duplicate_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request texts delivered more than once; only the repeated texts are decoded."""
    msgs = T.messages(spark, data_dir).where(F.col("value").isNotNull())
    dup = (msgs.groupBy("value")
               .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("topic").cast("int").alias("topics"),
                    F.min("kafka_ts").alias("first_ts"))
               .where(F.col("copies") >= 2))
    judged = R.decode_requests(dup)
    return judged.select("value", "copies", "topics", "first_ts", F.col("reason").isNull().alias("valid"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late valid requests reach the topic, by lateness bucket."""
    d = R.valid_requests(T.decoded(spark, data_dir, keep=("kafka_ts",)))
    delay = F.unix_millis("kafka_ts") - F.col("begintime")
    bucket = (F.when(delay < 0, "ahead").when(delay < 3_600_000, "on_time")
               .when(delay < 86_400_000, "hours").otherwise("days"))
    item_sum = F.aggregate("items", F.lit(0).cast("bigint"), lambda acc, e: acc + e["amount"])
    return (d.select(bucket.alias("bucket"), F.size("items").alias("_n"), item_sum.alias("_amt"))
             .groupBy("bucket").agg(F.count(F.lit(1)).alias("records"), F.sum("_n").cast("bigint").alias("items"),
                                    F.sum("_amt").alias("amount")))


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per topic and reason, with the reason's share of the topic's records."""
    counts = T.decoded(spark, data_dir, keep=("topic",)).groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("records"))
    # One row per (topic, reason): a handful of rows, so the window is tiny.
    share = F.col("records") / F.sum("records").over(Window.partitionBy("topic"))
    return (counts.withColumn("share", share.cast("double"))
                  .where(F.col("reason").isNotNull()).select("topic", "reason", "records", "share"))


def top_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three users with the largest amount per Shanghai day.

    ``row_number() <= 3`` lets Spark place a per-partition group limit before
    the shuffle, so each day ships at most three rows per partition.
    """
    totals = T.user_day_totals(spark, data_dir)
    w = Window.partitionBy("day_key").orderBy(F.col("amount").desc(), F.col("user_id").asc())
    return (totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= 3)
                  .select("day_key", "rank", "user_id", "amount"))


def system_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each system's share of all amounts per hour; null when the hour sums to 0."""
    agg = T.sum_by_user_hour_system(spark, data_dir)
    per = agg.groupBy("hour_key", "system").agg(F.sum("amount").alias("amount"))
    total = F.sum("amount").over(Window.partitionBy("hour_key"))
    return per.withColumn("share", F.when(total != 0, F.col("amount") / total).cast("double"))


def weekly_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and item count per user and reporting week (Monday-start weeks)."""
    items = T.explode_items(spark, data_dir)
    d = local_date_from_millis("begintime")
    return (items.select(pad_user_id("user_id").alias("user_id"), week_label(d, True).alias("week"), "amount")
                 .groupBy("user_id", "week").agg(F.sum("amount").alias("amount"),
                                                 F.count(F.lit(1)).alias("items")))


def weekly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each first week come back in later weeks (weeks start on Monday).

    Items are summed to one row per user and week before weeks are counted.
    """
    monday = F.trunc(local_date_from_millis("begintime"), "week")
    active = T.explode_items(spark, data_dir).groupBy("user_id", monday.alias("week")).agg(F.sum("amount").alias("amount"))
    first = active.withColumn("first_week", F.min("week").over(Window.partitionBy("user_id")))
    cohorts = (first.groupBy("first_week", (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later"))
                    .agg(F.count(F.lit(1)).alias("users"), F.sum("amount").alias("amount")))
    # Every cohort has its own week 0, with all its users.
    whole = F.max(F.when(F.col("weeks_later") == 0, F.col("users"))).over(Window.partitionBy("first_week"))
    return cohorts.withColumn("share", F.col("users") / whole)


def system_day_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each system's amount up to each hour of a day, beside the day before up to the same hour.

    The day before joins as rows of its own, moved one day on, so an hour finds
    the latest sum at or before it even if that hour had no items then.
    """
    day = local_date_from_millis("begintime")
    hours = (T.explode_items(spark, data_dir).groupBy("system", F.floor(hour_number("begintime")).alias("number"), day.alias("day"))
              .agg(F.sum("amount").alias("amount")))
    so_far = Window.partitionBy("system", "day").orderBy("number")
    today = hours.withColumn("day_to_date", F.sum("amount").over(so_far))
    before = today.select("system", (F.col("number") + 24).alias("number"), F.date_add("day", 1).alias("day"), F.col("day_to_date").alias("sum_then"))
    both = today.unionByName(before, allowMissingColumns=True)
    latest = F.last("sum_then", ignorenulls=True).over(so_far.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.withColumn("previous_day_to_date", F.coalesce(latest, F.lit(0).cast("bigint"))).where("amount IS NOT NULL")
                .select("system", ymd_key(F.col("day")).alias("day_key"), F.substring(hour_key_from_number("number"), 9, 2).alias("hour"),
                        "amount", "day_to_date", "previous_day_to_date"))


def hourly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transacting users and amount per Shanghai hour (exact)."""
    items = T.explode_items(spark, data_dir)
    return (items.select(hour_key("begintime").alias("hour_key"), "user_id", "amount")
                 .groupBy("hour_key").agg(F.count_distinct("user_id").alias("users"),
                                          F.sum("amount").alias("amount")))


# log2 of the HLL sketch size. Small groups stay in the sketch's exact coupon
# lists; large ones get a relative standard error of about 1.04 / 2**6 = 1.6%.
HLL_LG_K = 12


def distinct_estimate(col: str) -> Column:
    """Mergeable distinct-count sketch of a column, estimated as a long."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))).cast("bigint")


def approx_distinct_users_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    items = T.explode_items(spark, data_dir)
    return (items.select(hour_key("begintime").alias("hour_key"), "user_id")
                 .groupBy("hour_key").agg(distinct_estimate("user_id").alias("users_est")))


def approx_distinct_users_by_system_day(spark: SparkSession, data_dir: str) -> DataFrame:
    items = T.explode_items(spark, data_dir)
    return (items.select("system", ymd_key(local_date_from_millis("begintime")).alias("day_key"), "user_id")
                 .groupBy("system", "day_key").agg(distinct_estimate("user_id").alias("users_est")))


# Percentile sketch accuracy: rank error at most 1/accuracy of the item count.
PERCENTILE_ACCURACY = 10_000


def approx_amount_percentiles_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    items = T.explode_items(spark, data_dir)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (items.groupBy("system").agg(F.count(F.lit(1)).alias("items"), q.alias("_q"))
                 .select("system", "items", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                         F.col("_q")[2].alias("p99")))


def topic_throughput_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, null records and value bytes per topic partition and UTC append hour."""
    msgs = T.messages(spark, data_dir)
    return (msgs.groupBy("topic", "partition", window_start("kafka_ts", 3600).alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("records"),
                     F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
                     F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes")))


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and amount total of every output of the job over one batch.

    Items and the aggregate are checkpointed once, then each output is a
    small aggregate over them.
    """
    checkpoint_root(spark)
    items = T.explode_items(spark, data_dir).select("user_id", "begintime", "system", "amount").checkpoint()
    agg = A.sum_by_user_hour_system(items).checkpoint()
    outputs = {
        "explode_items": items,
        "sum_by_user_hour_system": agg,
        "user_hour_deltas": A.user_hour_deltas(agg),
        "user_day_deltas": A.user_day_deltas(agg),
        "user_system_hour_deltas": A.user_system_hour_deltas(agg),
        "user_system_day_deltas": A.user_system_day_deltas(agg),
        "user_hour_totals": A.user_hour_totals(agg),
        "user_day_totals": A.user_day_totals(agg),
        "user_system_hour_totals": A.user_system_hour_totals(agg),
        "user_system_day_totals": A.user_system_day_totals(agg),
    }
    frames = [df.agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("rows"),
                     F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("amount_total"))
              for name, df in outputs.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def hourly_json_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's hourly system amounts as one ``{data:[...]}`` envelope."""
    return A.user_envelopes(T.sum_by_user_hour_system(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits: when they started and ended, how many requests they held and what was spent."""
    return S.sessions(S.visits(T.valid_requests(spark, data_dir)))


def peak_online_users_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users were online at the busiest moment of each Shanghai hour, and when that was."""
    checkpoint_root(spark)
    return S.peak_online(S.visits(T.valid_requests(spark, data_dir)).checkpoint())


def uncovered_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds beyond all that the user had paid to the system, each request text counted once."""
    checkpoint_root(spark)
    repeats = A.repeated_records(T.messages(spark, data_dir))
    items = T.explode_items(spark, data_dir).join(repeats, ["topic", "partition", "offset"], "left_anti")
    return refunds.uncovered_refunds(items.checkpoint())


# Reference SQL (DuckDB, tables registered as views).
TOPIC_THROUGHPUT_BY_HOUR_SQL = """
SELECT topic, "partition", make_timestamp(epoch_us(kafka_ts) - (epoch_us(kafka_ts) % 3600000000)) AS hour_start,
       count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS null_values,
       CAST(coalesce(sum(strlen(value)), 0) AS BIGINT) AS value_bytes
FROM request_messages GROUP BY ALL
"""


def late_rewrite_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each Shanghai hour is rewritten by items that arrive later.

    Per hour_key of valid items: items and amount; append_hours, the number
    of distinct UTC append hours that delivered items to it (each is a batch
    window that changes the hour again); late_items and late_amount, those
    appended one hour or more after their begin time; last_append, the
    latest append time.
    """
    d = R.valid_requests(T.decoded(spark, data_dir, keep=("kafka_ts",)))
    items = R.explode_items(d, keep=("kafka_ts",))
    delay = F.unix_millis("kafka_ts") - F.col("begintime")
    late = delay >= 3_600_000
    return (items.select(hour_key("begintime").alias("hour_key"), "amount", "kafka_ts",
                         window_start("kafka_ts", 3600).alias("_append_hour"), late.alias("_late"))
                 .groupBy("hour_key")
                 .agg(F.count(F.lit(1)).alias("items"), F.sum("amount").alias("amount"),
                      F.count_distinct("_append_hour").alias("append_hours"),
                      F.count(F.when(F.col("_late"), 1)).alias("late_items"),
                      F.coalesce(F.sum(F.when(F.col("_late"), F.col("amount"))), F.lit(0)).cast("bigint")
                      .alias("late_amount"),
                      F.max("kafka_ts").alias("last_append")))
