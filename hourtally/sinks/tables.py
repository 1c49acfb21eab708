"""Replay-safe table writes.

Every batch overwrites its own ``(stream_id, batch_id)`` partition folder, so a
batch that is retried after a failure replaces its earlier rows, even by none,
instead of adding them twice. ``stream_id`` ties the
rows to one checkpoint: a new checkpoint restarts batch ids at 0 without
overwriting what an older one wrote.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.operators.amounts import DELTA_TABLES, with_delta_keys


def write_batch_partition(df: DataFrame, path: str, stream_id: str, batch_id: int) -> None:
    """Write ``df`` as the ``(stream_id, batch_id)`` partition of the Parquet table at ``path``."""
    df.write.mode("overwrite").parquet(f"{path}/stream_id={quote(stream_id, safe='')}/batch_id={batch_id}")


def write_amount_tables(agg: DataFrame, target_dir: str, stream_id: str, batch_id: int) -> None:
    """Send one batch's aggregate to the four dashboard delta tables.

    The aggregate is computed once and kept while the four projections are
    written; each table also stores ``day_key`` (``yyyyMMdd``) so totals can
    tell months apart, which the day-of-month column cannot.
    """
    rows = with_delta_keys(agg).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows.count()
        # The four writes are independent jobs over the kept aggregate; submitting
        # them together lets the scheduler run their tasks side by side.
        with ThreadPoolExecutor(max_workers=len(DELTA_TABLES)) as pool:
            futures = [pool.submit(write_batch_partition, rows.select(*cols, "day_key"), f"{target_dir}/{table}",
                                   stream_id, batch_id) for table, cols in DELTA_TABLES.items()]
            for f in futures:
                f.result()
    finally:
        rows.unpersist()


def read_amount_tables(spark: SparkSession, target_dir: str) -> DataFrame:
    """The four delta tables as one frame tagged with ``table_name``; missing columns are null."""
    frames = []
    for table, cols in DELTA_TABLES.items():
        df = spark.read.parquet(f"{target_dir}/{table}")
        frames.append(df.select(
            F.lit(table).alias("table_name"), F.col("batch_id").cast("bigint").alias("batch_id"),
            "user_id", "day_key",
            *[(F.col(c) if c in cols else F.lit(None).cast("string")).alias(c) for c in ("day", "hour", "system")],
            "amount"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000) -> None:
    """Append rows to a SQL table over JDBC; the writer batches inserts per partition."""
    (df.write.mode("append").option("batchsize", str(batch_size))
       .jdbc(url, table, properties=properties or {}))


def write_quarantine(rejected: DataFrame, path: str, stream_id: str, batch_id: int) -> None:
    """Store one batch's rejected records with their reason, replacing a retried batch's rows."""
    write_batch_partition(rejected.select("topic", "partition", "offset", "value", "reason"),
                          path, stream_id, batch_id)
