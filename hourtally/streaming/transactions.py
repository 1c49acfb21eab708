"""Streaming transaction jobs.

``stream_transactions`` runs the batch job inside ``foreachBatch``: sums are
per batch (no state, no watermark, late records add a new delta to their old
hour) and each batch replaces its own partitions, so a replayed batch never
counts twice. ``stream_cumulative_totals`` keeps running totals in the state
store instead; it has no watermark either, because late data is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from hourtally.operators.amounts import sum_by_user_hour_system, with_delta_keys
from hourtally.operators.joins import broadcast_if_small
from hourtally.operators.requests import decode_requests, explode_items, valid_requests
from hourtally.plans.transaction_job import JobTarget, run_transaction_batch
from hourtally.sinks.tables import write_batch_partition, write_quarantine


def resume_filter(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Keep records at or after each partition's start offset.

    ``starts`` has one row per topic partition; it is broadcast to the
    stream after a size check. Partitions without a start are read from their beginning.
    """
    s = starts.select("topic", "partition", F.col("start_offset").alias("_start"))
    return (messages.join(broadcast_if_small(s), ["topic", "partition"], "left")
                    .where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))).drop("_start"))


def saved_starts(spark, path: str, compute) -> DataFrame:
    """The start table saved at ``path``, computed and saved on the first call."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        compute().write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)


def resume_stream(spark, brokers: str, starts: DataFrame, partitions: list[tuple[str, int]],
                  max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka stream that resumes each partition at its start offset.

    ``starts`` comes from ``resume_offsets`` (committed offset, else earliest)
    and has at most one row per topic partition, so collecting it is bounded by
    the partition count. ``partitions`` lists every (topic, partition) that exists;
    empty and new ones, which have no start, are read from their beginning. Kafka applies these offsets only when the checkpoint is
    new; a restarted query continues from its checkpoint, which is the
    authority once it exists. Archived topics replayed from files use
    ``resume_filter`` with the same start table instead.
    """
    from hourtally.sources.kafka import read_topic_from_offsets, starting_offsets_json, with_all_partitions
    rows = [(r["topic"], r["partition"], r["start_offset"]) for r in
            starts.select("topic", "partition", "start_offset").collect()]
    return read_topic_from_offsets(spark, brokers, starting_offsets_json(with_all_partitions(rows, partitions)), max_offsets_per_trigger)


def stream_transactions(messages: DataFrame, target: JobTarget, checkpoint: str,
                        trigger: dict | None = None, initial_offsets: DataFrame | None = None) -> StreamingQuery:
    """Start the per-batch transaction job on a stream of topic records."""
    def run(batch: DataFrame, batch_id: int) -> None:
        run_transaction_batch(batch, batch_id, target, initial_offsets)

    return (messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
                    .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def stream_rejected_quarantine(messages: DataFrame, path: str, checkpoint: str, stream_id: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Route each batch's rejected records to the quarantine table as they arrive."""
    def run(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_requests(batch.select("topic", "partition", "offset", "value"))
        write_quarantine(decoded.where(F.col("reason").isNotNull()), path, stream_id, batch_id)

    return (messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
                    .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def cumulative_totals(messages: DataFrame) -> DataFrame:
    """Running totals per user, day, hour and system over a stream (stateful aggregate).

    The state is keyed by numbers; the texts of user, day and hour are made once per changed total.
    """
    items = explode_items(valid_requests(decode_requests(messages.select("topic", "partition", "offset", "value"))))
    return with_delta_keys(sum_by_user_hour_system(items)).select("user_id", "day_key", "hour", "system", "amount")


def stream_cumulative_totals(messages: DataFrame, path: str, checkpoint: str, stream_id: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Write the totals changed by each batch as that batch's partition (update mode).

    The newest row per key across batches is the current total; the state
    store and checkpoint carry the totals across restarts.
    """
    def run(changed: DataFrame, batch_id: int) -> None:
        write_batch_partition(changed, path, stream_id, batch_id)

    return (cumulative_totals(messages).writeStream.outputMode("update").foreachBatch(run)
                    .option("checkpointLocation", checkpoint)
                    .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def latest_totals(changes: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The current value per key from update-mode change rows: the one of the newest batch."""
    return changes.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))
