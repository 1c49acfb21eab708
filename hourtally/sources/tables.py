"""Reading the input tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir/name.parquet``.

    Callers select only the columns they use, so the scan's ReadSchema is
    pruned and filters on plain columns are pushed into the Parquet reader.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def balance_scan(df: DataFrame) -> DataFrame:
    """Spread an under-split scan over all cores before CPU-heavy per-row work.

    A large table arrives in many file splits, one task each, and is left
    alone. A table stored as a few big row groups yields fewer tasks than the
    cluster has cores; then a round-robin repartition to the default
    parallelism lets decoding and framing run on every core. The check only
    plans the scan, it runs nothing.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
