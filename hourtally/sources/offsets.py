"""The committed-offsets table: reading it and storing new snapshots.

Commits are written as numbered snapshots (``seq=<n>``) rather than
overwriting one file set, so a crash in the middle of a commit never loses the
previous state: readers take the newest complete snapshot.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hourtally.operators.offsets import OFFSET_COLUMNS

OFFSET_SCHEMA = "groupid string, topic string, partitionid int, offset bigint"
# Streams under one target are numbered in the order in which they started.
SNAPSHOT_SCHEMA = f"{OFFSET_SCHEMA}, stream_no bigint"


def normalize_offsets(df: DataFrame) -> DataFrame:
    """Cast an offsets table to ``groupid string, topic string, partitionid int, offset bigint``."""
    return df.select(F.col("groupid").cast("string"), F.col("topic").cast("string"),
                     F.col("partitionid").cast("int"), F.col("offset").cast("bigint"))


def read_offsets(spark: SparkSession, path: str | None = None, jdbc_url: str | None = None,
                 table: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Read the whole committed-offsets table from Parquet or over JDBC."""
    if jdbc_url:
        return normalize_offsets(spark.read.jdbc(jdbc_url, table, properties=properties or {}))
    return normalize_offsets(spark.read.parquet(path))


def snapshot_path(store_dir: str, stream_id: str, seq: int) -> str:
    """Folder of one committed snapshot: one per stream and batch."""
    return f"{store_dir}/stream_id={quote(stream_id, safe='')}/seq={seq:012d}"


def read_snapshot(spark: SparkSession, store_dir: str, stream_id: str, seq: int) -> DataFrame | None:
    """Snapshot ``seq`` of a stream, or None when it was never committed."""
    try:
        return normalize_offsets(spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshot_path(store_dir, stream_id, seq)))
    except AnalysisException:
        return None


def stream_number(spark: SparkSession, store_dir: str, stream_id: str, seq: int) -> int:
    """The number of a stream: its own if it has committed before, else one above all others.

    The batch before ``seq`` knows it, so a running stream reads one snapshot. Only
    a stream's first batch, and a batch after one without offsets, looks through the store.
    """
    if seq > 0:
        try:
            before = spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshot_path(store_dir, stream_id, seq - 1)).select("stream_no").first()
        except AnalysisException:
            before = None
        if before and before.stream_no is not None:
            return before.stream_no
    try:
        snaps = spark.read.schema(f"{SNAPSHOT_SCHEMA}, stream_id string").parquet(store_dir)
    except AnalysisException:
        return 0
    own = F.max(F.when(F.col("stream_id") == stream_id, F.coalesce("stream_no", F.lit(0))))
    row = snaps.agg(own.alias("own"), F.max(F.coalesce("stream_no", F.lit(0))).alias("last")).first()
    return row.own if row.own is not None else 0 if row.last is None else row.last + 1


def read_latest_snapshot(spark: SparkSession, store_dir: str, initial: DataFrame | None = None,
                         exclude: tuple[str, int] | None = None) -> DataFrame:
    """The newest committed snapshot under ``store_dir`` (any stream); ``initial`` (or empty) when none.

    This lists every snapshot and is meant for readers and restarts; a running
    stream reads its previous batch's snapshot by path instead. ``exclude``
    names a (stream_id, seq) snapshot about to be rewritten, which must not be
    read while it is overwritten.
    """
    empty = initial if initial is not None else spark.createDataFrame([], OFFSET_SCHEMA)
    try:
        snaps = spark.read.schema(f"{SNAPSHOT_SCHEMA}, stream_id string, seq bigint").parquet(store_dir)
    except AnalysisException:
        return empty
    if exclude is not None:
        snaps = snaps.where(~((F.col("stream_id") == exclude[0]) & (F.col("seq") == exclude[1])))
    if snaps.limit(1).count() == 0:
        return empty
    # A later stream numbers its batches from 0 again, so the stream's number counts first.
    place = F.struct(F.coalesce("stream_no", F.lit(0)), "seq", "stream_id")
    newest = snaps.agg(F.max(place).alias("_newest"))
    # A global aggregate: exactly one row.
    picked = snaps.join(F.broadcast(newest), place == F.col("_newest"))
    return normalize_offsets(picked)


def commit_snapshot(offsets: DataFrame, store_dir: str, stream_id: str, seq: int) -> None:
    """Store ``offsets`` as snapshot ``seq`` of a stream; rewriting the same ``seq`` is idempotent.

    The table holds one row per group and partition, so it is written as one file.
    """
    number = stream_number(offsets.sparkSession, store_dir, stream_id, seq)
    offsets.select(*OFFSET_COLUMNS, F.lit(number).cast("bigint").alias("stream_no")).coalesce(1).write.mode("overwrite").parquet(
        snapshot_path(store_dir, stream_id, seq))
