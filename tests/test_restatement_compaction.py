"""Corrections of counted requests, and merged batches."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brute_force import decode
from hourtally.functions.times import hour_key
from hourtally.operators.amounts import DELTA_TABLES, sum_by_user_hour_system
from hourtally.plans import compaction, corrections, transactions
from hourtally.plans.transaction_job import JobTarget, read_committed, run_transaction_batch
from hourtally.session import new_run_dir

GROUP = ("user_id", "hour_key", "system")


def _hour_keys(spark, begins):
    frame = spark.createDataFrame([(b,) for b in set(begins)], "b long")
    return {r.b: r.key for r in frame.select("b", hour_key("b").alias("key")).collect()}


def _hourly(spark, target):
    t = read_committed(spark, target, "transaction_user_system_hour").withColumn("hour_key", F.concat("day_key", "hour"))
    sums = t.groupBy(*GROUP).agg(F.sum("amount").alias("amount")).where("amount != 0")
    return {(r.user_id, r.hour_key, r.system): r.amount for r in sums.collect()}


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_restated_amounts(spark, table, request):
    folder = request.getfixturevalue(table)
    fixes = spark.read.parquet(f"{folder}/request_corrections.parquet")
    newest = {(r.topic, r.partition, r.offset): r.value for r in fixes.orderBy("revision").collect()}
    parts = []
    for r in transactions.messages(spark, folder).collect():
        place = (r.topic, r.partition, r.offset)
        reason, *old = decode(r.value)
        if place in newest and reason is None:
            again, *new = decode(newest[place])
            parts += [(-1, *old)] + ([(1, *new)] if again is None else [])
    keys, want = _hour_keys(spark, [p[2] for p in parts]), defaultdict(int)
    for sign, user, begin, items in parts:
        for system, amount in items:
            want[str(user).rjust(10, "0"), keys[begin], system] += sign * amount
    got = corrections.restated_amounts_job(spark, folder)
    assert got.columns == [*GROUP, "amount"]
    assert {(r.user_id, r.hour_key, r.system): r.amount for r in got.collect()} == {k: v for k, v in want.items() if v} != {}


def test_corrections_in_any_steps_give_the_corrected_topic(spark, sf001):
    """Early revisions first, then all: the tables hold what the topic with all corrections gives, and a further run adds nothing."""
    topic, fixes = transactions.messages(spark, sf001), spark.read.parquet(f"{sf001}/request_corrections.parquet")
    target = JobTarget(new_run_dir(spark, "restatement-test"))
    run_transaction_batch(topic, 0, target)
    first = fixes.groupBy("topic", "partition", "offset").agg(F.min("revision").alias("revision"))
    early = fixes.join(first, ["topic", "partition", "offset", "revision"])
    assert corrections.restate_corrected(spark, target, topic, early)
    assert corrections.restate_corrected(spark, target, topic, fixes)
    corrections.recover_corrected(spark, target, fixes)
    newest = corrections.newest_corrections(fixes)
    corrected = topic.join(newest, ["topic", "partition", "offset"], "left").withColumn(
        "value", F.when(F.col("revision").isNull(), F.col("value")).otherwise(F.col("corrected"))).drop("revision", "corrected")
    want = sum_by_user_hour_system(corrections.explode_items(transactions.R.valid_requests(transactions.R.decode_requests(corrected))))
    want = {(r.user_id, r.hour_key, r.system): r.amount for r in want.where("amount != 0").collect()}
    assert _hourly(spark, target) == want
    assert corrections.restate_corrected(spark, target, topic, fixes) == 0
    assert _hourly(spark, target) == want


def test_merged_batches_keep_all_totals(spark, sf0001, monkeypatch):
    topic = transactions.messages(spark, sf0001).cache()
    target = JobTarget(new_run_dir(spark, "compaction-test"), stream_id="till/1")
    batch = lambda n: run_transaction_batch(topic.where(F.col("offset") % 12 == n), n, target)
    sums = lambda: {t: sorted(map(str, read_committed(spark, target, t).groupBy(
        *[c for c in cols if c != "amount"], "day_key").agg(F.sum("amount")).collect())) for t, cols in DELTA_TABLES.items()}
    numbers = lambda: {r.batch_id for r in read_committed(spark, target, "transaction_user_day").select("batch_id").distinct().collect()}
    for n in range(7):
        batch(n)
    assert compaction.compact_amount_tables(spark, target) is None
    for n in range(7, 10):
        batch(n)
    before = sums()
    with monkeypatch.context() as broken:  # a merge that ends before its commit
        broken.setattr(spark, "range", lambda *_, **__: 1 / 0, raising=False)
        with pytest.raises(ZeroDivisionError):
            compaction.compact_amount_tables(spark, target)
    assert sums() == before and numbers() == set(range(10))
    assert compaction.compact_amount_tables(spark, target) == 2
    assert sums() == before and numbers() == set(range(2, 10))
    merged = read_committed(spark, target, "transaction_user_system_hour").where("batch_id = 2")
    assert merged.count() == merged.select("user_id", "day_key", "hour", "system").distinct().count()
    assert compaction.compact_amount_tables(spark, target) is None
    batch(10), batch(11)
    before = sums()
    assert compaction.compact_amount_tables(spark, target) == 4
    assert sums() == before and numbers() == set(range(4, 12))
    assert _hourly(spark, target) == {tuple(r)[:3]: r.amount for r in transactions.sum_by_user_hour_system(spark, sf0001).where("amount != 0").collect()}
