"""Global ordering with positions, without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourtally.session import checkpoint_root


def global_position(df: DataFrame, order: list[Column], out_col: str = "position") -> DataFrame:
    """Sort ``df`` globally and number the rows from 1 in that order.

    The sort is range-partitioned across the cluster. Each row gets its index
    inside its partition from ``monotonically_increasing_id``; a table with one
    row per partition (its row count) gives each partition's starting offset.
    That table has as many rows as partitions, so the window over it and the
    broadcast back are bounded whatever the data size. The sorted data is
    checkpointed first so both uses see the same partitions.
    """
    checkpoint_root(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_mid", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"))
    # One row per partition: bounded by spark.sql.shuffle.partitions, safe to broadcast.
    out = sorted_df.join(F.broadcast(starts), "_pid")
    return (out.withColumn(out_col, F.coalesce(F.col("_start"), F.lit(0)) + local + 1)
               .drop("_pid", "_mid", "_start"))
