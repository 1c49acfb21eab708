import glob
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hourtally.functions import times
from hourtally.session import checkpoint_root, new_run_dir
from hourtally.sinks.tables import write_batch_partition
from hourtally.sources.offsets import OFFSET_SCHEMA, commit_snapshot, read_latest_snapshot, read_snapshot, snapshot_path


def _offset(spark, store):
    return [r.offset for r in read_latest_snapshot(spark, store).collect()]


def test_newest_offsets_after_two_lost_checkpoints(spark):
    store = f"{new_run_dir(spark, 'offsets')}/offsets"
    table = lambda offset: spark.createDataFrame([("g", "t", 0, offset)], OFFSET_SCHEMA)
    for stream, batch, offset in (("s1", 0, 10), ("s1", 1, 20), ("s1", 2, 30), ("s2", 0, 40), ("s2", 1, 50), ("a3", 0, 60)):
        commit_snapshot(table(offset), store, stream, batch)
        assert _offset(spark, store) == [offset]
    commit_snapshot(table(61), store, "a3", 0)
    assert _offset(spark, store) == [61]


def test_a_running_stream_reads_one_snapshot(spark):
    """All other snapshots are unreadable here, so a commit that looked at them would fail."""
    store = f"{new_run_dir(spark, 'offsets')}/offsets"
    table = spark.createDataFrame([("g", "t", 0, 10)], OFFSET_SCHEMA)
    for batch in range(3):
        commit_snapshot(table, store, "s/1", batch)
    for batch in range(2):
        for part in glob.glob(f"{snapshot_path(store, 's/1', batch)}/part-*"):
            with open(part, "wb") as file:
                file.write(b"made unreadable for the test")
        for checksum in glob.glob(f"{snapshot_path(store, 's/1', batch)}/.part-*"):
            os.unlink(checksum)
    commit_snapshot(table, store, "s/1", 3)
    assert read_snapshot(spark, store, "s/1", 3).first().offset == 10


def test_a_retry_without_rows_replaces_the_old_ones(spark):
    path = f"{new_run_dir(spark, 'retry')}/table"
    rows = spark.range(3)
    write_batch_partition(rows, path, "s/1", 0)
    assert {(r.stream_id, r.batch_id) for r in spark.read.parquet(path).collect()} == {("s/1", 0)}
    write_batch_partition(rows.where("id < 0"), path, "s/1", 0)
    assert spark.read.parquet(path).count() == 0


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError):
        checkpoint_root(session)


def test_36_hours_across_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp_seconds(1772866800) created_at, '2026-03-07' day_text, 0L begin_ms")
        row = times.shift_times(df).select((F.unix_seconds("plus_36h") - F.unix_seconds("created_at")).alias("s")).first()
        assert row.s == 36 * 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_trailing_newline_is_other_text(spark):
    row = spark.range(1).select(times.strict_date(F.lit("2026-03-07\n")).alias("bad"), times.strict_date(F.lit("2026-03-07")).alias("good")).first()
    assert row.bad is None and row.good is not None
