"""Streaming word counts: per micro-batch counts and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourtally.operators.words import preview_batch, tokens, word_count
from hourtally.sinks.tables import write_batch_partition


def stream_word_counts(lines: DataFrame, path: str, checkpoint: str, stream_id: str,
                       trigger: dict | None = None, show: bool = True) -> StreamingQuery:
    """Count words in each batch on its own, store the counts and print ten of them."""
    def run(batch: DataFrame, batch_id: int) -> None:
        counts = word_count(batch)
        write_batch_partition(counts, path, stream_id, batch_id)
        if show:
            preview_batch(spark_read_batch(batch, path, stream_id, batch_id)).show(10, truncate=False)

    return (lines.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
                 .trigger(**(trigger or {"processingTime": "2 seconds"})).start())


def spark_read_batch(batch: DataFrame, path: str, stream_id: str, batch_id: int) -> DataFrame:
    """One stored batch of word counts, read back from its partition."""
    return (batch.sparkSession.read.parquet(path)
                 .where((F.col("stream_id") == stream_id) & (F.col("batch_id") == batch_id))
                 .select("word", "n"))


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Running counts per word over a stream (stateful aggregate, update mode)."""
    return lines.select(F.explode(tokens("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))


def stream_word_totals(lines: DataFrame, path: str, checkpoint: str, stream_id: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Write the word totals changed by each batch as that batch's partition."""
    def run(changed: DataFrame, batch_id: int) -> None:
        write_batch_partition(changed, path, stream_id, batch_id)

    return (running_word_counts(lines).writeStream.outputMode("update").foreachBatch(run)
                 .option("checkpointLocation", checkpoint)
                 .trigger(**(trigger or {"processingTime": "2 seconds"})).start())
