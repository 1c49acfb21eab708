"""Brings corrections that producers send later into the amount tables.

Rejected requests are added once they are corrected. Each run looks at the quarantined records that no earlier run recovered, adds
those whose newest correction is valid to the four delta tables, and then writes them to a ledger.
The ledger is the run's commit record and marks the records as recovered: a
run that failed before it leaves a batch that the next run overwrites, and a run that
finds nothing new writes nothing.

Requests that were counted and then corrected are restated in the same way: the tables get the
difference, and a ledger of its own remembers which revision of each record they hold.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hourtally.functions.fields import pad_user_id
from hourtally.functions.times import hour_key_from_number, hour_number
from hourtally.operators.corrections import PLACE, newest_corrections, replay_rejected, restate_valid
from hourtally.operators.joins import broadcast_if_small
from hourtally.operators.requests import explode_items, rejected_requests
from hourtally.plans import transactions as T
from hourtally.plans.transaction_job import RECOVERY_STREAM, RESTATEMENT_STREAM, JobTarget, run_transaction_batch
from hourtally.session import new_run_dir
from hourtally.sinks.tables import write_amount_tables, write_batch_partition
from hourtally.sources.offsets import normalize_offsets
from hourtally.sources.tables import read_table

LEDGER_SCHEMA = ("topic string, partition int, offset bigint, revision int, user_id string, hour_key string, system string, amount bigint, "
                 "batch_id bigint")


def read_ledger(spark: SparkSession, target: JobTarget) -> DataFrame:
    """What all runs so far have recovered: one row per record, hour and system."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(f"{target.recovered}/stream_id={RECOVERY_STREAM}")
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def read_quarantine(spark: SparkSession, target: JobTarget) -> DataFrame:
    """The quarantined records, with ``recovered`` marking those that are back in the tables."""
    marks = read_ledger(spark, target).select(*PLACE).distinct().withColumn("_mark", F.lit(True))
    return (spark.read.parquet(target.quarantine).join(marks, list(PLACE), "left")
                 .select(*PLACE, "value", "reason", F.coalesce("_mark", F.lit(False)).alias("recovered")))


def recover_corrected(spark: SparkSession, target: JobTarget, corrections: DataFrame) -> int:
    """Add newly corrected records to the tables under ``target``; returns the number of rows added to the ledger."""
    ledger = read_ledger(spark, target)
    last = ledger.agg(F.max("batch_id")).first()[0]
    batch_id = 0 if last is None else last + 1
    pending = read_quarantine(spark, target).where("NOT recovered").dropDuplicates(list(PLACE))
    valid = replay_rejected(pending, corrections).where("new_reason IS NULL")
    items = explode_items(valid, keep=(*PLACE, "revision"))
    rows = (items.groupBy(*PLACE, "revision", "user_id", hour_number("begintime").alias("_hour"), "system").agg(F.sum("amount").alias("amount"))
                 .select(*PLACE, "revision", pad_user_id("user_id").alias("user_id"), hour_key_from_number("_hour").alias("hour_key"),
                         "system", "amount").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        added = rows.count()
        if added:
            sums = rows.groupBy("user_id", "hour_key", "system").agg(F.sum("amount").alias("amount"))
            write_amount_tables(sums, target.tables, RECOVERY_STREAM, batch_id)
            write_batch_partition(rows, target.recovered, RECOVERY_STREAM, batch_id)
        return added
    finally:
        rows.unpersist()


def read_restated(spark: SparkSession, target: JobTarget) -> DataFrame:
    """What all runs so far have changed: one row per run, record, user, hour and system; unchanged sums have amount 0."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(f"{target.restated}/stream_id={RESTATEMENT_STREAM}")
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def restate_corrected(spark: SparkSession, target: JobTarget, messages: DataFrame, corrections: DataFrame) -> int:
    """Let the newest corrections replace counted records in the tables under ``target``; returns the number of rows added to the ledger.

    A record whose newest revision the tables already hold is left alone. For a later one, what earlier runs
    changed for the record is taken off, so only the difference to the revision applied before is added.
    """
    ledger = read_restated(spark, target)
    last = ledger.agg(F.max("batch_id")).first()[0]
    batch_id = 0 if last is None else last + 1
    applied = ledger.groupBy(*PLACE).agg(F.max("revision").alias("applied"))
    newest = (newest_corrections(corrections).join(applied, list(PLACE), "left")
              .where("applied IS NULL OR revision > applied").drop("applied"))
    changed = restate_valid(messages, broadcast_if_small(newest)).select(
        *PLACE, "revision", pad_user_id("user_id").alias("user_id"), hour_key_from_number("hour").alias("hour_key"), "system", "amount")
    before = ledger.drop("revision", "batch_id").withColumn("amount", -F.col("amount")).join(newest.select(*PLACE, "revision"), list(PLACE))
    rows = (changed.unionByName(before).groupBy(*PLACE, "revision", "user_id", "hour_key", "system")
                   .agg(F.sum("amount").alias("amount")).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        added = rows.count()
        if added:
            sums = rows.groupBy("user_id", "hour_key", "system").agg(F.sum("amount").alias("amount")).where("amount != 0")
            write_amount_tables(sums, target.tables, RESTATEMENT_STREAM, batch_id)
            write_batch_partition(rows, target.restated, RESTATEMENT_STREAM, batch_id)
        return added
    finally:
        rows.unpersist()


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected record with the verdict on its newest correction."""
    rejected = rejected_requests(T.decoded(spark, data_dir))
    out = replay_rejected(rejected, read_table(spark, data_dir, "request_corrections"))
    return out.select(*PLACE, "reason", "new_reason", F.col("new_reason").isNull().alias("passes"))


def recovered_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transaction job over the topic, then recover what has been corrected since.

    Returns the recovered amount per user, hour and system and the number of records in it.
    """
    target = JobTarget(new_run_dir(spark, "recovered_amounts"))
    run_transaction_batch(T.messages(spark, data_dir), 0, target, normalize_offsets(read_table(spark, data_dir, "stored_offsets")))
    recover_corrected(spark, target, read_table(spark, data_dir, "request_corrections"))
    return read_ledger(spark, target).groupBy("user_id", "hour_key", "system").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("requests"))


def restated_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transaction job over the topic, then replace the requests that were corrected after they had been counted.

    Returns by how much the total of each user, hour and system changed.
    """
    target = JobTarget(new_run_dir(spark, "restated_amounts"))
    topic = T.messages(spark, data_dir)
    run_transaction_batch(topic, 0, target, normalize_offsets(read_table(spark, data_dir, "stored_offsets")))
    restate_corrected(spark, target, topic, read_table(spark, data_dir, "request_corrections"))
    return (read_restated(spark, target).groupBy("user_id", "hour_key", "system").agg(F.sum("amount").alias("amount"))
            .where("amount != 0"))
