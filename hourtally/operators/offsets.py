"""Consumer offsets: ranges read, where to resume, and committing.

Offsets are keyed by ``(groupid, topic, partitionid)``. These tables grow
with the number of topic partitions, not with the data, so joining them to
per-partition summaries is cheap; the per-record work is a single partial
aggregation over the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OFFSET_COLUMNS = ("groupid", "topic", "partitionid", "offset")


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Half-open offset range and record count per topic partition of a batch.

    Every record counts, whether its value is valid, null or repeated; idle
    partitions give no row, so committing leaves their old offset in place.
    """
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"))


def group_offsets(stored: DataFrame, group: str) -> DataFrame:
    """The smallest committed offset per topic partition for one consumer group."""
    return (stored.where(F.col("groupid") == group)
                  .groupBy("topic", F.col("partitionid").alias("partition"))
                  .agg(F.min("offset").alias("stored_offset")))


def resume_offsets(partitions: DataFrame, stored: DataFrame, group: str) -> DataFrame:
    """Where to resume each partition: the committed offset, else the earliest one.

    ``partitions`` has ``topic``, ``partition`` and ``earliest_offset``. A
    committed offset below the earliest (expired) also starts at the earliest.
    Offsets of other groups and of partitions the topic lacks are ignored.
    """
    g = group_offsets(stored, group)
    j = partitions.join(g, ["topic", "partition"], "left")
    use_stored = F.col("stored_offset").isNotNull() & (F.col("stored_offset") >= F.col("earliest_offset"))
    return j.select(
        "topic", "partition",
        F.when(use_stored, F.col("stored_offset")).otherwise(F.col("earliest_offset")).alias("start_offset"),
        F.when(use_stored, F.lit("stored")).otherwise(F.lit("earliest")).alias("source"))


def partition_bounds(messages: DataFrame) -> DataFrame:
    """Earliest offset and end offset (largest plus one) of each topic partition."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest_offset"), (F.max("offset") + 1).alias("end_offset"))


def consumer_lag(bounds: DataFrame, stored: DataFrame, group: str) -> DataFrame:
    """Records still to read per partition: end offset minus the resume offset."""
    r = resume_offsets(bounds, stored, group)
    return (bounds.join(r, ["topic", "partition"])
                  .select("topic", "partition", "end_offset", "start_offset", "source",
                          (F.col("end_offset") - F.col("start_offset")).alias("lag")))


def upsert_offsets(stored: DataFrame, ranges: DataFrame, group: str) -> DataFrame:
    """Commit a batch's next offsets for ``group``: last write wins per partition.

    Every stored row of ``group`` for a partition the batch read is replaced
    by one row holding ``until_offset``; all other rows stay exactly as they
    were, repeats included.
    """
    new = ranges.select(F.lit(group).alias("groupid"), "topic",
                        F.col("partition").cast("int").alias("partitionid"),
                        F.col("until_offset").alias("offset"))
    keep = stored.select(*OFFSET_COLUMNS).join(
        new.select("groupid", "topic", "partitionid"), ["groupid", "topic", "partitionid"], "left_anti")
    return keep.unionByName(new)


# Offsets per range in which a task looks for gaps.
GAP_RANGE = 1_000_000


def missing_ranges(records: DataFrame, width: int = GAP_RANGE) -> DataFrame:
    """Runs of offsets that no record has, between a partition's smallest and largest one.

    A topic partition is cut into ranges of ``width`` offsets, each searched on its own, so no
    task holds a whole partition. Only each range's first and last offset go on to
    the step that looks for gaps between ranges.
    """
    ranged = records.select("topic", "partition", "offset", F.floor(F.col("offset") / width).alias("range"))
    inside = Window.partitionBy("topic", "partition", "range").orderBy("offset")
    borders = ranged.groupBy("topic", "partition", "range").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    between = Window.partitionBy("topic", "partition").orderBy("range")
    before = (ranged.select("topic", "partition", F.lag("offset").over(inside).alias("before"), F.col("offset").alias("at"))
                    .union(borders.select("topic", "partition", F.lag("last").over(between), "first")))
    return before.where("at - before > 1").select("topic", "partition", (F.col("before") + 1).alias("from_offset"), F.col("at").alias("until_offset"))


def lost_records(records: DataFrame, stored: DataFrame, group: str) -> DataFrame:
    """Ranges of records that a consumer group can no longer get.

    ``cause`` is "missing" for gaps between the records present, and "expired" where
    the group's committed offset lies below the partition's first record.
    """
    earliest = records.groupBy("topic", "partition").agg(F.min("offset").alias("until_offset"))
    expired = (earliest.join(group_offsets(stored, group), ["topic", "partition"]).where("stored_offset < until_offset")
                       .select("topic", "partition", F.col("stored_offset").alias("from_offset"), "until_offset", F.lit("expired").alias("cause")))
    every = missing_ranges(records).withColumn("cause", F.lit("missing")).unionByName(expired)
    return every.select("topic", "partition", "from_offset", "until_offset", (F.col("until_offset") - F.col("from_offset")).alias("lost"), "cause")
