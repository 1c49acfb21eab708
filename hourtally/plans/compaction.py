"""Merges the rows of old stream batches, so that tables written every few seconds stay quick to read.

The merged rows go to a folder of their own, and a one-row file written after all four tables commits
them. Readers (``read_committed``) look for it first, then read either the merged rows or the old
batches. A merge that failed before it is not seen, and the next one overwrites it. The stream writes on
meanwhile, as no merge touches its batches. The old folders stay for readers that have begun; a storage
rule may expire them later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.operators.amounts import DELTA_TABLES
from hourtally.plans.streams import run_daily_batches
from hourtally.plans.transaction_job import JobTarget, committed_batches, last_merge, merge_folder, read_committed
from hourtally.session import apply_job_conf

# The newest batches, which are left as they are.
KEEP_BATCHES = 7


def compact_amount_tables(spark: SparkSession, target: JobTarget, keep: int = KEEP_BATCHES) -> int | None:
    """Merge all but the newest ``keep`` batches of the target's stream in the four delta tables.

    Rows that differ only in their amount give way to one with the sum. Returns the newest merged batch, or None if there
    was nothing new to merge. Adaptive execution sizes the files, so their number follows the rows and not the batches.
    """
    apply_job_conf(spark)
    numbers = committed_batches(spark, target).where(F.col("stream_id") == target.stream_id).select("batch_id").distinct()
    newest = numbers.orderBy(F.desc("batch_id")).limit(keep + 1).collect()
    before = last_merge(spark, target)
    if len(newest) <= keep or newest[keep].batch_id == before:
        return None
    upto = newest[keep].batch_id
    for table, columns in DELTA_TABLES.items():
        old = read_committed(spark, target, table).where((F.col("stream_id") == target.stream_id) & (F.col("batch_id") <= upto))
        keys = [c for c in (*columns, "day_key") if c != "amount"]
        old.groupBy(*keys).agg(F.sum("amount").alias("amount")).write.mode("overwrite").parquet(f"{merge_folder(target)}/{table}/{upto}")
    spark.range(upto, upto + 1, numPartitions=1).toDF("batch_id").write.mode("append").parquet(f"{merge_folder(target)}/done")
    return upto


def compact_amount_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream in daily batches, merge the old ones, and return the hourly amounts as readers find them then."""
    target = run_daily_batches(spark, data_dir, "compaction")
    compact_amount_tables(spark, target)
    t = read_committed(spark, target, "transaction_user_system_hour")
    return t.select(F.col("batch_id").cast("bigint").alias("batch_id"), "user_id", F.concat("day_key", "hour").alias("hour_key"), "system", "amount")
