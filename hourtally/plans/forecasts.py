"""The daily forecast of every system's hourly amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.functions.times import hour_number, local_date_from_instant, local_date_from_millis, ymd_key
from hourtally.operators import requests as R
from hourtally.operators.forecast import appended_amounts, forecast_days
from hourtally.plans import transactions as T
from hourtally.session import new_run_dir
from hourtally.sources.tables import read_table

TOPIC = "txn-requests"


def write_forecasts(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the forecast of each day on which the topic got a record, and of the day after the last one.

    Returns the forecasts (day, hour, system, expected) and the hourly sums that they are made from, as stored under ``root``.
    """
    valid = R.valid_requests(T.decoded(spark, data_dir, keep=("kafka_ts",)))
    hour = F.pmod(hour_number("begintime"), F.lit(24)).cast("int")
    items = R.explode_items(valid, keep=("kafka_ts",)).select(
        "system", local_date_from_millis("begintime").alias("begin_day"), hour.alias("hour"),
        local_date_from_instant("kafka_ts").alias("append_day"), "amount")
    appended_amounts(items).write.parquet(f"{root}/sums")
    sums = spark.read.parquet(f"{root}/sums")
    records = read_table(spark, data_dir, "request_messages").where(F.col("topic") == TOPIC)
    days = records.select(local_date_from_instant("kafka_ts").alias("day")).distinct()
    days = days.union(days.agg(F.date_add(F.max("day"), 1).alias("day")).where("day IS NOT NULL"))
    days.write.parquet(f"{root}/days")
    forecast_days(sums, spark.read.parquet(f"{root}/days")).write.parquet(f"{root}/forecasts")
    return spark.read.parquet(f"{root}/forecasts"), sums


def amount_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each system was expected to move in every hour of a day, beside what it did move.

    The forecast of the coming day is only written, as nothing stands beside it yet.
    """
    root = new_run_dir(spark, "forecasts")
    forecasts, sums = write_forecasts(spark, data_dir, root)
    moved = sums.groupBy("begin_day", "hour", "system").agg(F.sum("amount").alias("amount"))
    coming = spark.read.parquet(f"{root}/days").agg(F.max("day")).scalar()
    same = ((F.col("f.day") == F.col("m.begin_day")) & (F.col("f.hour") == F.col("m.hour")) & F.col("f.system").eqNullSafe(F.col("m.system")))
    return forecasts.where(F.col("day") < coming).alias("f").join(moved.alias("m"), same, "left").select(
        ymd_key(F.col("f.day")).alias("day_key"), F.format_string("%02d", "f.hour").alias("hour"), "f.system",
        F.coalesce("amount", F.lit(0).cast("bigint")).alias("amount"), "expected")
