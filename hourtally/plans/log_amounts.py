"""Tails growing log files into the amount tables, one run per listing.

A run delivers the lines that are new since the positions the run before it saved. It
publishes them as topic records, adds their amounts to the four delta tables and keeps
the rejected ones with file, offset and reason. Then it saves the new positions, and last of all a row
in ``runs``, its commit record. A run that was stopped earlier is done again from
the same positions and replaces its own rows, so stopping at any point loses and
repeats nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hourtally.operators.amounts import sum_by_user_hour_system
from hourtally.operators.joins import broadcast_if_small
from hourtally.operators.requests import decode_requests, explode_items, rejected_requests, valid_requests
from hourtally.session import apply_job_conf, new_run_dir
from hourtally.sinks.tables import write_amount_tables, write_batch_partition
from hourtally.sources import logs as L
from hourtally.sources.kafka import line_records
from hourtally.sources.tables import read_table

STREAM = "log-tail"
POSITION_COLUMNS = ("file_id", "pos", "file")
PLACE = ("path", "byteoffset")


def run_listing(sources: DataFrame, listing: DataFrame, positions: DataFrame, root: str, run: int, resumed: bool,
                publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Deliver one listing's new lines as run number ``run``; returns the saved positions.

    ``publish`` receives the lines (value and headers), for example to send them to a
    broker with ``publish_lines``. By default they are kept as topic records under ``root``.
    """
    spark = listing.sparkSession
    spans = L.tail_positions(sources, listing, positions, resumed=resumed).persist(StorageLevel.MEMORY_AND_DISK)
    groups = broadcast_if_small(sources.select("group_name", "headers", "path_header"))
    lines = (L.log_tail_lines(sources, listing, positions, spans=spans).join(groups, "group_name")
              .select(*PLACE, F.col("line").alias("value"), L.headers_map(F.col("headers"), F.col("path_header"), F.col("path")).alias("headers"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    text = F.col("value").cast("string")
    # Bytes that are not UTF-8 are no request.
    decoded = decode_requests(lines.select(*PLACE, F.when(F.is_valid_utf8(text), text).alias("value")), keep=PLACE).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        if publish:
            publish(lines.select("value", "headers"))
        else:
            write_batch_partition(line_records(lines), f"{root}/topic", STREAM, run)
        write_amount_tables(sum_by_user_hour_system(explode_items(valid_requests(decoded), keep=PLACE)), f"{root}/tables", STREAM, run)
        write_batch_partition(rejected_requests(decoded).select(*PLACE, "reason"), f"{root}/quarantine", STREAM, run)
        moved = L.saved_positions(spans).select(*POSITION_COLUMNS)
        # A file that is missing from this listing may come back.
        kept = positions.select(*POSITION_COLUMNS).join(moved, "file_id", "left_anti")
        write_batch_partition(kept.unionByName(moved), f"{root}/positions", STREAM, run)
        listing.limit(1).select("listed_at").coalesce(1).write.mode("overwrite").parquet(f"{root}/runs/run={run}")
    finally:
        for df in (decoded, lines, spans):
            df.unpersist()
    return read_positions(spark, root, run)


def read_positions(spark: SparkSession, root: str, run: int) -> DataFrame:
    """The positions that run number ``run`` saved."""
    return spark.read.schema("file_id string, pos bigint, file string").parquet(f"{root}/positions/stream_id={STREAM}/batch_id={run}")


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """The finished runs: number and listing time."""
    try:
        return spark.read.schema("listed_at timestamp, run bigint").parquet(f"{root}/runs")
    except AnalysisException:
        return spark.createDataFrame([], "listed_at timestamp, run bigint")


def tail_to_amounts(sources: DataFrame, listings: DataFrame, first_positions: DataFrame, root: str, most: int | None = None,
                    publish: Callable[[DataFrame], None] | None = None) -> int:
    """Run all listings later than the last finished run, ``most`` of them at most; returns their number.

    ``first_positions`` counts only until a run has saved its own. The finished runs are
    looked up once; after that each run hands its positions to the next.
    """
    spark = listings.sparkSession
    last = read_runs(spark, root).agg(F.max(F.struct("run", "listed_at")).alias("last")).first().last
    run, positions = (last.run + 1, read_positions(spark, root, last.run)) if last else (0, first_positions)
    instants = listings.select("listed_at").distinct().orderBy("listed_at")
    todo = [r.listed_at for r in (instants.where(F.col("listed_at") > last.listed_at) if last else instants).collect()][:most]
    for run, at in enumerate(todo, run):
        positions = run_listing(sources, listings.where(F.col("listed_at") == at), positions, root, run, resumed=run > 0, publish=publish)
    return len(todo)


def read_log_amounts(spark: SparkSession, root: str) -> DataFrame:
    """What each listing's finished run added, per user, hour and system."""
    t = spark.read.parquet(f"{root}/tables/transaction_user_system_hour")
    runs = broadcast_if_small(read_runs(spark, root).withColumnRenamed("run", "batch_id"))
    return t.join(runs, "batch_id").select("listed_at", "user_id", F.concat("day_key", "hour").alias("hour_key"), "system", "amount")


def log_tail_to_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail all listings one after another; the amounts that each of them brought."""
    apply_job_conf(spark)
    root = new_run_dir(spark, "log_tail_amounts")
    tail_to_amounts(*(read_table(spark, data_dir, name) for name in ("log_sources", "log_snapshots", "log_positions")), root)
    return read_log_amounts(spark, root)
