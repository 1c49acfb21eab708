"""Transaction queries over a stored topic table.

Each function takes ``(spark, data_dir)`` and reads ``request_messages``
(``topic, partition, offset, kafka_ts, value``) from ``data_dir``; the whole
table is treated as one batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.operators import amounts as A
from hourtally.operators import requests as R
from hourtally.plans.transaction_job import JobTarget, run_transaction_batch
from hourtally.session import apply_job_conf, new_run_dir
from hourtally.sinks.tables import read_amount_tables, write_batch_partition, write_quarantine
from hourtally.sources.tables import balance_scan, read_table

MESSAGE_COLUMNS = ("topic", "partition", "offset", "kafka_ts", "value")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic records with a fixed column set."""
    apply_job_conf(spark)
    return balance_scan(read_table(spark, data_dir, "request_messages").select(*MESSAGE_COLUMNS))


def decoded(spark: SparkSession, data_dir: str, keep=("topic", "partition", "offset")) -> DataFrame:
    return R.decode_requests(messages(spark, data_dir), keep=keep)


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded(spark, data_dir).select(*R.PARSED_COLUMNS)


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.valid_requests(decoded(spark, data_dir))


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dropped record with its reason, written to a quarantine table as batch 0."""
    d = decoded(spark, data_dir, keep=("topic", "partition", "offset", "value"))
    path = f"{new_run_dir(spark, 'quarantine')}/quarantine"
    write_quarantine(R.rejected_requests(d), path, "backfill", 0)
    return spark.read.parquet(path).select("topic", "partition", "offset", "value", "reason")


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.explode_items(valid_requests(spark, data_dir))


def sum_by_user_hour_system(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sum_by_user_hour_system(explode_items(spark, data_dir))


def repeat_free_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sums that count a request once however often it was sent, and what its copies add."""
    return A.sum_without_repeats(messages(spark, data_dir), explode_items(spark, data_dir))


def _append_deltas(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Append the topic's hourly sums to one delta table, as one batch, and read that batch back."""
    rows = A.delta_rows(sum_by_user_hour_system(spark, data_dir), table)
    path = f"{new_run_dir(spark, 'deltas')}/{table}"
    write_batch_partition(rows, path, "backfill", 0)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def user_hour_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _append_deltas(spark, data_dir, "transaction_user_hour")


def user_day_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _append_deltas(spark, data_dir, "transaction_user_day")


def user_system_hour_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _append_deltas(spark, data_dir, "transaction_user_system_hour")


def user_system_day_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _append_deltas(spark, data_dir, "transaction_user_system_day")


def user_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.user_hour_totals(sum_by_user_hour_system(spark, data_dir))


def user_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.user_day_totals(sum_by_user_hour_system(spark, data_dir))


def user_system_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.user_system_hour_totals(sum_by_user_hour_system(spark, data_dir))


def user_system_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.user_system_day_totals(sum_by_user_hour_system(spark, data_dir))


def order_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.order_by_key(sum_by_user_hour_system(spark, data_dir))


def amount_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four total grains from one grouping-sets pass, written as a table each and read back together."""
    root = new_run_dir(spark, "amount_totals")
    result = A.all_totals(A.with_delta_keys(sum_by_user_hour_system(spark, data_dir))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for grain, cols in A.TOTAL_GRAINS.items():
            result.where(F.col("grain") == grain).select(*cols, "amount").write.parquet(f"{root}/{grain}_totals")
    finally:
        result.unpersist()
    tables = (spark.read.parquet(f"{root}/{grain}_totals").withColumn("grain", F.lit(grain)) for grain in A.TOTAL_GRAINS)
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return every.select("grain", "user_id", "day_key", "hour", "system", "amount")


def transaction_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transaction job once over the whole topic as batch 0.

    Writes the four delta tables, the quarantine and the committed offsets,
    then returns the hourly aggregate rebuilt from ``transaction_user_system_hour``.
    """
    target = JobTarget(new_run_dir(spark, "transaction_backfill"))
    stored = read_table(spark, data_dir, "stored_offsets")
    run_transaction_batch(messages(spark, data_dir), 0, target, stored)
    t = spark.read.parquet(f"{target.tables}/transaction_user_system_hour")
    return t.select("user_id", F.concat("day_key", "hour").alias("hour_key"), "system", "amount")


def write_amount_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write batch 0's aggregate to the four delta tables twice and read them back.

    The second write is the retry of the same batch; it replaces the first. The aggregate is
    stored before, so that the retry need not decode the topic again.
    """
    from hourtally.sinks.tables import write_amount_tables as write
    root = new_run_dir(spark, "amount_tables")
    sum_by_user_hour_system(spark, data_dir).write.parquet(f"{root}-aggregate")
    agg = spark.read.parquet(f"{root}-aggregate")
    write(agg, root, "backfill", 0)
    write(agg, root, "backfill", 0)
    return read_amount_tables(spark, root).select(
        "table_name", "batch_id", "user_id", "day_key", "day", "hour", "system", "amount")
