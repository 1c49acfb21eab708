"""One batch of the transaction job, shared by the backfill and the stream.

decode -> split valid and rejected -> explode items -> hourly sums -> four
delta tables -> quarantine -> commit next offsets, in that order, so the
offsets snapshot is the commit record of a batch: a batch whose offsets were
never written is simply run again and overwrites its own partitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hourtally.operators.amounts import sum_by_user_hour_system
from hourtally.operators.joins import broadcast_if_small
from hourtally.operators.offsets import offset_ranges, upsert_offsets
from hourtally.operators.requests import decode_requests, explode_items, valid_requests
from hourtally.sinks.tables import write_amount_tables, write_quarantine
from hourtally.sources.offsets import commit_snapshot, read_latest_snapshot, read_snapshot

DASHBOARD_GROUP = "txn-dashboard"
# The stream id under which corrected records are added to the tables.
RECOVERY_STREAM = "recovery"
# The stream id under which corrections of counted records change the tables.
RESTATEMENT_STREAM = "restatement"


@dataclass(frozen=True)
class JobTarget:
    """Where a transaction job writes: tables, quarantine and offsets under one folder."""

    root: str
    stream_id: str = "backfill"
    group: str = DASHBOARD_GROUP

    @property
    def tables(self) -> str:
        return f"{self.root}/tables"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def recovered(self) -> str:
        return f"{self.root}/recovered"

    @property
    def restated(self) -> str:
        return f"{self.root}/restated"

    @property
    def merged(self) -> str:
        return f"{self.root}/merged"

    @property
    def offsets(self) -> str:
        return f"{self.root}/offsets"


def decode_batch(messages: DataFrame) -> DataFrame:
    """Decode a batch into what its tables need, keeping the raw value only on rejected records."""
    decoded = decode_requests(messages.select("topic", "partition", "offset", "value"))
    return decoded.drop("day", "endtime").withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def run_transaction_batch(messages: DataFrame, batch_id: int, target: JobTarget,
                          initial_offsets: DataFrame | None = None) -> None:
    """Process one batch of topic records end to end.

    The decoded batch is kept (memory, then disk) for its three uses: the
    aggregate, the quarantine and the offset ranges. Its valid rows carry
    only their items, not the JSON text, so it is much smaller than the input.
    """
    spark = messages.sparkSession
    decoded = decode_batch(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        agg = sum_by_user_hour_system(explode_items(valid_requests(decoded)))
        write_amount_tables(agg, target.tables, target.stream_id, batch_id)
        write_quarantine(decoded.where(F.col("reason").isNotNull()), target.quarantine,
                         target.stream_id, batch_id)
        ranges = offset_ranges(decoded)
        stored = previous_offsets(spark, target, batch_id, initial_offsets)
        commit_snapshot(upsert_offsets(stored, ranges, target.group), target.offsets, target.stream_id, batch_id)
    finally:
        decoded.unpersist()


def previous_offsets(spark: SparkSession, target: JobTarget, batch_id: int,
                     initial_offsets: DataFrame | None) -> DataFrame:
    """The offsets committed by the batch before ``batch_id``: one snapshot read by its path.

    Batch 0 of a stream starts from ``initial_offsets`` (or the newest snapshot
    of an earlier stream under the same target, when there is one).
    """
    if batch_id > 0:
        prev = read_snapshot(spark, target.offsets, target.stream_id, batch_id - 1)
        if prev is not None:
            return prev
    return read_latest_snapshot(spark, target.offsets, initial_offsets, exclude=(target.stream_id, batch_id))


def read_tables(spark: SparkSession, target: JobTarget, table: str) -> DataFrame:
    """One of the delta tables a job wrote, all batches."""
    return spark.read.parquet(f"{target.tables}/{table}")


def committed_batches(spark: SparkSession, target: JobTarget) -> DataFrame:
    """(stream_id, batch_id) of every batch whose commit record exists: its offsets, or its recovered or restated records."""
    snaps = spark.read.parquet(target.offsets)
    done = snaps.select("stream_id", F.col("seq").cast("bigint").alias("batch_id")).distinct()
    for ledger in (target.recovered, target.restated):
        try:
            done = done.union(spark.read.parquet(ledger).select("stream_id", F.col("batch_id").cast("bigint")).distinct())
        except AnalysisException:
            continue
    return done


def last_merge(spark: SparkSession, target: JobTarget) -> int | None:
    """The newest batch of the target's stream that was merged with all before it, if any was."""
    try:
        return spark.read.schema("batch_id bigint").parquet(f"{merge_folder(target)}/done").agg(F.max("batch_id")).first()[0]
    except AnalysisException:
        return None


def merge_folder(target: JobTarget) -> str:
    """Where the merged batches of the target's stream are."""
    return f"{target.merged}/{quote(target.stream_id, safe='')}"


def read_committed(spark: SparkSession, target: JobTarget, table: str) -> DataFrame:
    """Rows of a delta table from committed batches only.

    A batch that failed between its table writes and its offsets commit left
    partial rows; a restart from the checkpoint rewrites them, but a restart
    without the checkpoint replays those records under a new stream id. Reading
    through the commit records counts every record once either way. There is
    one commit row per batch, far fewer than table rows.

    Old batches of the target's stream that were merged are read in their merged form.
    """
    merged = last_merge(spark, target)
    rows, done = read_tables(spark, target, table), committed_batches(spark, target)
    if merged is not None:
        newer = (F.col("stream_id") != target.stream_id) | (F.col("batch_id") > merged)
        rows, done = rows.where(newer), done.where(newer)
    rows = rows.join(broadcast_if_small(done), ["stream_id", "batch_id"], "left_semi")
    if merged is None:
        return rows
    old = spark.read.parquet(f"{merge_folder(target)}/{table}/{merged}")
    return rows.unionByName(old.withColumns({"stream_id": F.lit(target.stream_id), "batch_id": F.lit(merged)}))
