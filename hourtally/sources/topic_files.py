"""Topic archives as files: write a stored topic as ordered segments and stream it back.

A topic table (``topic, partition, offset, kafka_ts, value``) is cut into
segments of consecutive offsets per partition. Segments are written one after
another, and a stream that drains each of them before the next one is written
replays every partition in offset order, in one batch per segment, the way a topic
consumer reads what has arrived. This is how backfills and tests drive the
streaming jobs without a broker.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.operators.joins import broadcast_if_small
from hourtally.sources.tables import balance_scan

TOPIC_SCHEMA = "topic string, partition int, offset bigint, kafka_ts timestamp, value string"


def segment_of(messages: DataFrame, segments: int) -> DataFrame:
    """Add ``_segment``: the record's share of its partition's offset range, 0 to ``segments - 1``.

    Partition bounds are one row per topic partition; they are broadcast after a size check.
    """
    bounds = messages.groupBy("topic", "partition").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    j = messages.join(broadcast_if_small(bounds), ["topic", "partition"])
    seg = F.floor((F.col("offset") - F.col("_lo")) * F.lit(segments) / (F.col("_hi") - F.col("_lo") + 1))
    return j.withColumn("_segment", seg.cast("int")).drop("_lo", "_hi")


def deliver_topic(messages: DataFrame, segment: Column, path: str) -> Iterator[int]:
    """Write the records segment by segment, in ascending order, and yield after each one.

    ``segment`` numbers the records' segments; there are only as many as batches to come. The
    records are first sorted into one folder per segment, next to ``path``, so a segment's
    delivery reads that segment alone. A segment's files are spread over all cores,
    however few topic partitions it has.
    """
    staged = f"{path}-by-segment"
    (messages.select("topic", "partition", "offset", "kafka_ts", "value", segment.cast("bigint").alias("_segment"))
             .hint("rebalance", "_segment").write.partitionBy("_segment").parquet(staged))
    sorted_records = messages.sparkSession.read.parquet(staged)
    for row in sorted_records.select("_segment").distinct().orderBy("_segment").collect():
        records = sorted_records.where(F.col("_segment") == row[0]).drop("_segment")
        # A large segment is already read by many tasks, each writing a file, so only a small one is shuffled again.
        balance_scan(records).write.mode("overwrite").parquet(f"{path}/seg-{row[0]:012d}")
        yield row[0]


def write_topic_segments(messages: DataFrame, path: str, segments: int,
                         only: range | None = None) -> list[str]:
    """Write ``segments`` folders of consecutive offsets, oldest first; returns their paths.

    The input is kept while the segments are cut from it, and within a segment
    each topic partition lands in exactly one file. ``only`` writes a subset
    (for example the segments that arrived since a stop).
    """
    staged = segment_of(messages.select("topic", "partition", "offset", "kafka_ts", "value"), segments)
    # One hash shuffle shared by all segments: each segment then holds a partition's
    # records in a single file, so every micro-batch reads a contiguous offset
    # range of each partition it touches.
    staged = staged.repartition("topic", "partition", "_segment").persist(StorageLevel.MEMORY_AND_DISK)
    paths = []
    try:
        for i in (only if only is not None else range(segments)):
            p = f"{path}/seg-{i:05d}"
            staged.where(F.col("_segment") == i).drop("_segment").write.mode("overwrite").parquet(p)
            paths.append(p)
    finally:
        staged.unpersist()
    return paths


def read_topic_segments(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the segments under ``path`` in the order they were written; by default all that are there at once.

    Files are taken oldest first. Every file of a segment is older than every
    file of the next one, so any number of files per trigger keeps each
    partition's offsets in order across batches.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{path}/seg-*")
