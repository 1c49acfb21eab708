"""Kafka topics as sources and sinks.

These functions build the Structured Streaming Kafka reader and writer. The
Kafka connector package must be on the cluster's classpath; record
projections are plain DataFrame functions and work on any Kafka-shaped frame.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def starting_offsets_json(starts: list[tuple[str, int, int]]) -> str:
    """Kafka ``startingOffsets`` JSON from (topic, partition, offset); -2 means earliest."""
    out: dict[str, dict[str, int]] = {}
    for topic, partition, offset in starts:
        out.setdefault(topic, {})[str(partition)] = int(offset)
    return json.dumps(out, sort_keys=True)


def with_all_partitions(starts: list[tuple[str, int, int]], partitions: list[tuple[str, int]]) -> list[tuple[str, int, int]]:
    """A start for every partition, as the reader needs: its own, or the earliest record (-2)."""
    known = {(topic, partition): offset for topic, partition, offset in starts}
    return [(topic, partition, known.get((topic, partition), -2)) for topic, partition in sorted(set(partitions) | set(known))]


def kafka_reader_options(brokers: str, topics: str | None = None, assign_offsets: str | None = None,
                         max_offsets_per_trigger: int | None = None, min_partitions: int | None = None) -> dict:
    """Options for ``readStream.format("kafka")``: subscribe to a comma list or resume at offsets.

    A stream whose next records have expired fails instead of going on without them.
    """
    opts = {"kafka.bootstrap.servers": brokers, "failOnDataLoss": "true"}
    if assign_offsets:
        topics_in = sorted(json.loads(assign_offsets))
        opts["subscribe"] = ",".join(topics_in)
        opts["startingOffsets"] = assign_offsets
    elif topics:
        opts["subscribe"] = ",".join(t.strip() for t in topics.split(",") if t.strip())
        opts["startingOffsets"] = "latest"
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def topic_records(kafka_df: DataFrame) -> DataFrame:
    """Project Kafka source rows to ``topic, partition, offset, kafka_ts, value`` (keys are dropped)."""
    return kafka_df.select("topic", "partition", "offset", F.col("timestamp").alias("kafka_ts"),
                           F.col("value").cast("string").alias("value"))


def read_topic_from_offsets(spark: SparkSession, brokers: str, starting_offsets: str,
                            max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream message values from given offsets per partition."""
    opts = kafka_reader_options(brokers, assign_offsets=starting_offsets,
                                max_offsets_per_trigger=max_offsets_per_trigger)
    return topic_records(spark.readStream.format("kafka").options(**opts).load())


def read_topics(spark: SparkSession, brokers: str, topics: str, min_partitions: int | None = None) -> DataFrame:
    """Subscribe to comma-separated topics; a new consumer starts at the latest offsets."""
    opts = kafka_reader_options(brokers, topics, min_partitions=min_partitions)
    return topic_records(spark.readStream.format("kafka").options(**opts).load())


def line_records(lines: DataFrame) -> DataFrame:
    """Lines (``value`` bytes or text, ``headers`` map) in the form of the Kafka writer."""
    headers = F.transform(F.map_entries("headers"), lambda e: F.struct(e["key"].alias("key"), e["value"].cast("binary").alias("value")))
    return lines.select(F.col("value").cast("binary").alias("value"), headers.alias("headers"))


def publish_lines(lines: DataFrame, brokers: str, topic: str, checkpoint: str | None = None):
    """Publish each line as one record of ``topic`` with its headers.

    A stream needs a ``checkpoint`` and is returned as a running query; a batch is published at once.
    """
    records = line_records(lines)
    writer = records.writeStream.option("checkpointLocation", checkpoint) if lines.isStreaming else records.write
    writer = writer.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic)
    return writer.start() if lines.isStreaming else writer.save()
