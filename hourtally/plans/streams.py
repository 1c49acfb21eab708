"""Streaming queries replayed over a stored topic.

Each function lets the stored topic arrive in segments. After each one the stream
runs until it has read everything (``availableNow``), stops, and later goes on from its
checkpoint, so every query runs in several batches and over several restarts.
The tables it wrote are read back as the stated result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourtally.operators.offsets import partition_bounds, resume_offsets
from hourtally.plans.transaction_job import DASHBOARD_GROUP, JobTarget, read_committed
from hourtally.session import apply_job_conf, new_run_dir
from hourtally.sources.offsets import normalize_offsets, read_latest_snapshot
from hourtally.sources.tables import read_table
from hourtally.sources.topic_files import deliver_topic, read_topic_segments, segment_of
from hourtally.streaming import transactions as ST
from hourtally.streaming import words as SW

SEGMENTS = 4
DRAIN = {"availableNow": True}


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _replay(topic: DataFrame, root: str, start: Callable[[DataFrame], StreamingQuery], segment: Column | None = None) -> None:
    """Let ``topic`` arrive in segments and run the stream that ``start`` starts after each; one batch per segment."""
    if segment is None:
        topic, segment = segment_of(topic, SEGMENTS), F.col("_segment")
    for _ in deliver_topic(topic, segment, f"{root}/topic"):
        _drain(start(read_topic_segments(topic.sparkSession, f"{root}/topic")))


def _inputs(spark: SparkSession, data_dir: str, label: str) -> tuple[DataFrame, DataFrame, str, JobTarget]:
    """The transaction topic, the committed offsets, a new work folder and the job's target in it."""
    apply_job_conf(spark)
    root = new_run_dir(spark, label)
    return (read_table(spark, data_dir, "request_messages"), normalize_offsets(read_table(spark, data_dir, "stored_offsets")), root,
            JobTarget(f"{root}/out", stream_id="stream-0"))


def run_transaction_stream(spark: SparkSession, data_dir: str, label: str) -> tuple[JobTarget, DataFrame]:
    """Replay the topic through the transaction stream; returns its target and the offsets it started from."""
    topic, stored, root, target = _inputs(spark, data_dir, label)
    _replay(topic, root, lambda stream: ST.stream_transactions(stream, target, f"{root}/checkpoint", DRAIN, stored))
    return target, stored


def transaction_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch deltas over the replayed topic, regrouped per user, day, hour and system."""
    target, _ = run_transaction_stream(spark, data_dir, "transaction_stream")
    t = read_committed(spark, target, "transaction_user_system_hour")
    return t.groupBy("user_id", "day_key", "hour", "system").agg(F.sum("amount").alias("amount"))


def run_daily_batches(spark: SparkSession, data_dir: str, label: str) -> JobTarget:
    """Replay the topic through the transaction stream so that every UTC day's records make up one batch.

    Batch numbers come from the stream's checkpoint, so they go on after each stop. Every
    partition has a committed offset from the first batch on, its earliest
    one while it has no records.
    """
    topic, stored, root, target = _inputs(spark, data_dir, label)
    bounds = partition_bounds(topic.select("topic", "partition", "offset"))
    starts = resume_offsets(bounds, stored.limit(0), target.group).select(
        F.lit(target.group).alias("groupid"), "topic", F.col("partition").alias("partitionid"), F.col("start_offset").alias("offset"))
    starts.write.parquet(f"{root}/starts")
    starts = spark.read.parquet(f"{root}/starts")
    day = F.floor(F.unix_seconds(F.col("kafka_ts").cast("timestamp")) / 86_400)
    _replay(topic, root, lambda stream: ST.stream_transactions(stream, target, f"{root}/checkpoint", DRAIN, starts), day)
    return target


def hourly_amounts_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which batch wrote which amount, when every UTC day's records make up one batch."""
    t = read_committed(spark, run_daily_batches(spark, data_dir, "amounts_by_batch"), "transaction_user_system_hour")
    return t.select("stream_id", F.col("batch_id").cast("bigint").alias("batch_id"), "user_id",
                    F.concat("day_key", "hour").alias("hour_key"), "system", "amount")


def stream_offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The committed-offsets table after the transaction stream drained the topic."""
    target, stored = run_transaction_stream(spark, data_dir, "offset_commits")
    return read_latest_snapshot(spark, target.offsets, stored)


def transaction_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the dashboard group's committed offsets, with stops and restarts on the way.

    The committed offsets decide only where the new checkpoint starts. That place is
    saved with the checkpoint, and every later start goes by what is saved there.
    """
    topic, stored, root, target = _inputs(spark, data_dir, "transaction_restart")

    def start(stream: DataFrame) -> StreamingQuery:
        starts = ST.saved_starts(spark, f"{root}/checkpoint-starts", lambda: resume_offsets(
            partition_bounds(topic.select("topic", "partition", "offset")), stored, DASHBOARD_GROUP))
        return ST.stream_transactions(ST.resume_filter(stream, starts), target, f"{root}/checkpoint", DRAIN, stored)

    _replay(topic, root, start)
    t = read_committed(spark, target, "transaction_user_system_hour")
    return (t.groupBy("user_id", F.concat("day_key", "hour").alias("hour_key"), "system")
             .agg(F.sum("amount").alias("amount")))


def stream_rejected_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    topic, _, root, _ = _inputs(spark, data_dir, "quarantine")
    _replay(topic, root, lambda stream: ST.stream_rejected_quarantine(stream, f"{root}/quarantine", f"{root}/checkpoint", "stream-0", DRAIN))
    return spark.read.parquet(f"{root}/quarantine").select("topic", "partition", "offset", "value", "reason")


def stream_cumulative_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    topic, _, root, _ = _inputs(spark, data_dir, "cumulative_totals")
    _replay(topic, root, lambda stream: ST.stream_cumulative_totals(stream, f"{root}/totals", f"{root}/checkpoint", "stream-0", DRAIN))
    return ST.latest_totals(spark.read.parquet(f"{root}/totals"), ["user_id", "day_key", "hour", "system"], "amount")


def _text_topics(spark: SparkSession, data_dir: str, topics: str) -> DataFrame:
    """The text topics of a comma-separated list."""
    apply_job_conf(spark)
    return read_table(spark, data_dir, "text_messages").where(F.col("topic").isin([t.strip() for t in topics.split(",")]))


def word_count_stream_job(spark: SparkSession, data_dir: str, topics: str = "ops-chat,ops-alerts") -> DataFrame:
    """Per-batch word counts over the replayed text topics, summed across batches."""
    root = new_run_dir(spark, "word_count_stream")
    _replay(_text_topics(spark, data_dir, topics), root,
            lambda stream: SW.stream_word_counts(stream, f"{root}/counts", f"{root}/checkpoint", "stream-0", DRAIN, show=True))
    return spark.read.parquet(f"{root}/counts").groupBy("word").agg(F.sum("n").alias("n"))


def word_totals_stream(spark: SparkSession, data_dir: str, topics: str = "ops-chat,ops-alerts") -> DataFrame:
    root = new_run_dir(spark, "word_totals")
    _replay(_text_topics(spark, data_dir, topics), root,
            lambda stream: SW.stream_word_totals(stream, f"{root}/totals", f"{root}/checkpoint", "stream-0", DRAIN))
    return ST.latest_totals(spark.read.parquet(f"{root}/totals"), ["word"], "n")
