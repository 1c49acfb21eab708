from pyspark.sql import functions as F

from hourtally.operators import requests as R
from hourtally.operators.amounts import sum_by_user_hour_system
from hourtally.plans import streams as PS
from hourtally.plans import transactions as T
from hourtally.plans import words as PW
from hourtally.plans.transaction_job import JobTarget, committed_batches, run_transaction_batch
from hourtally.session import new_run_dir
from hourtally.sinks.tables import read_amount_tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_equals_backfill_regrouped(spark, sf0001):
    stream = PS.transaction_stream_job(spark, sf0001)
    batch = T.user_system_hour_totals(spark, sf0001)
    assert _same(stream.select("user_id", "day_key", "hour", "system", "amount"),
                 batch.select("user_id", "day_key", "hour", "system", "amount"))


def test_every_segment_is_a_batch(spark, sf0001):
    target, _ = PS.run_transaction_stream(spark, sf0001, "batches-test")
    assert sorted(r.batch_id for r in committed_batches(spark, target).collect()) == list(range(PS.SEGMENTS))


def test_amounts_by_batch(spark, sf0001):
    """Each UTC day of append time is a batch; a late request counts in the batch that read it."""
    topic = T.messages(spark, sf0001)
    day = F.to_date(F.col("kafka_ts"))
    numbers = topic.select(day.alias("day")).distinct().orderBy("day").collect()
    got = PS.hourly_amounts_by_batch(spark, sf0001)
    assert got.select("stream_id").distinct().count() == 1 and len(numbers) > 20
    assert _same(got.groupBy("user_id", "hour_key", "system").agg(F.sum("amount")), T.sum_by_user_hour_system(spark, sf0001))
    for number in (0, 7, len(numbers) - 1):
        records = topic.where(day == numbers[number].day)
        want = sum_by_user_hour_system(R.explode_items(R.valid_requests(R.decode_requests(records))))
        assert _same(got.where(F.col("batch_id") == number).drop("stream_id", "batch_id"), want)


def test_restart_processes_rest_once(spark, sf0001):
    from hourtally.plans.offsets import resume_offsets
    from hourtally.streaming.transactions import resume_filter
    got = PS.transaction_restart_job(spark, sf0001)
    rest = resume_filter(T.messages(spark, sf0001), resume_offsets(spark, sf0001))
    want = sum_by_user_hour_system(R.explode_items(R.valid_requests(R.decode_requests(rest))))
    assert _same(got, want)
    assert want.count() < T.sum_by_user_hour_system(spark, sf0001).count()


def test_replayed_batch_does_not_double(spark, sf0001):
    target = JobTarget(new_run_dir(spark, "replay-test"))
    msgs = T.messages(spark, sf0001)
    run_transaction_batch(msgs, 0, target)
    once = read_amount_tables(spark, target.tables).agg(F.sum("amount"), F.count(F.lit(1))).first()
    run_transaction_batch(msgs, 0, target)
    twice = read_amount_tables(spark, target.tables).agg(F.sum("amount"), F.count(F.lit(1))).first()
    assert once == twice
    q = spark.read.parquet(target.quarantine)
    assert q.count() == T.rejected_requests(spark, sf0001).count()


def test_running_totals_and_quarantine(spark, sf0001):
    assert _same(PS.stream_cumulative_totals(spark, sf0001), T.user_system_hour_totals(spark, sf0001))
    assert _same(PS.stream_rejected_quarantine(spark, sf0001), T.rejected_requests(spark, sf0001))


def test_word_streams_equal_batch(spark, sf0001):
    batch = PW.word_count(spark, sf0001)
    assert _same(PS.word_count_stream_job(spark, sf0001), batch)
    assert _same(PS.word_totals_stream(spark, sf0001), batch)


def test_crash_between_table_writes_then_restart(spark, sf0001, monkeypatch):
    import pytest
    import hourtally.sinks.tables as sinks
    from hourtally.operators.offsets import partition_bounds
    from hourtally.operators.offsets import resume_offsets as resume
    from hourtally.plans.transaction_job import read_committed
    from hourtally.sources.offsets import read_latest_snapshot
    from hourtally.sources.tables import read_table
    from hourtally.sources.topic_files import read_topic_segments, write_topic_segments
    from hourtally.streaming.transactions import resume_filter, stream_transactions

    root = new_run_dir(spark, "crash-test")
    topic = read_table(spark, sf0001, "request_messages")
    write_topic_segments(topic, f"{root}/topic", 4)
    want = T.user_system_hour_totals(spark, sf0001).select("user_id", "day_key", "hour", "system", "amount")
    real_write = sinks.write_batch_partition

    def failing_write(df, path, stream_id, batch_id):
        if batch_id == 1 and path.endswith("transaction_user_day"):
            raise RuntimeError("injected failure between table writes")
        real_write(df, path, stream_id, batch_id)

    def regrouped(target):
        t = read_committed(spark, target, "transaction_user_system_hour")
        return t.groupBy("user_id", "day_key", "hour", "system").agg(F.sum("amount").alias("amount"))

    for keep_checkpoint in (True, False):
        target = JobTarget(f"{root}/out-{keep_checkpoint}", stream_id="s1")
        monkeypatch.setattr(sinks, "write_batch_partition", failing_write)
        q = stream_transactions(read_topic_segments(spark, f"{root}/topic", 1), target,
                                f"{root}/chk-{keep_checkpoint}", {"availableNow": True})
        with pytest.raises(Exception):
            q.awaitTermination()
        monkeypatch.setattr(sinks, "write_batch_partition", real_write)
        if keep_checkpoint:
            rerun_target, chk, stream = target, f"{root}/chk-{keep_checkpoint}", read_topic_segments(
                spark, f"{root}/topic", 1)
        else:
            # Checkpoint lost: resume from the committed offsets under a new stream id.
            committed = read_latest_snapshot(spark, target.offsets)
            starts = resume(partition_bounds(topic.select("topic", "partition", "offset")), committed, target.group)
            rerun_target = JobTarget(target.root, stream_id="s2")
            chk = f"{root}/chk-new"
            stream = resume_filter(read_topic_segments(spark, f"{root}/topic", 1), starts)
        q = stream_transactions(stream, rerun_target, chk, {"availableNow": True})
        q.awaitTermination()
        assert _same(regrouped(rerun_target), want), keep_checkpoint


def test_segments_keep_partitions_contiguous(spark, sf001):
    from hourtally.sources.tables import read_table
    from hourtally.sources.topic_files import write_topic_segments
    root = new_run_dir(spark, "segments-test")
    # Spread every partition's records over many input partitions first.
    spread = read_table(spark, sf001, "request_messages").repartition(8)
    paths = write_topic_segments(spread, f"{root}/topic", 4)
    files = (spark.read.parquet(*paths).select(F.input_file_name().alias("f"), "topic", "partition")
             .distinct().groupBy("topic", "partition", F.regexp_extract("f", r"seg-(\d+)", 1).alias("seg"))
             .agg(F.count_distinct("f").alias("files")))
    assert files.where(F.col("files") > 1).count() == 0


def test_a_segment_of_one_partition_is_read_by_many_tasks(spark):
    from hourtally.sources.topic_files import deliver_topic, read_topic_segments
    root = new_run_dir(spark, "delivery-test")
    topic = spark.range(4000).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                                     F.timestamp_seconds("id").alias("kafka_ts"), F.lit("x").alias("value"))
    seen = []
    for number in deliver_topic(topic, F.floor(F.col("offset") / 1000), f"{root}/topic"):
        rows = spark.read.parquet(f"{root}/topic/seg-{number:012d}")
        assert rows.columns == read_topic_segments(spark, f"{root}/topic").columns
        seen.append((number, rows.agg(F.min("offset"), F.max("offset"), F.count("offset")).first()[:]))
        assert rows.select(F.input_file_name()).distinct().count() >= spark.sparkContext.defaultParallelism
    assert seen == [(n, (n * 1000, n * 1000 + 999, 1000)) for n in range(4)]


def test_a_small_batch_is_written_as_few_files(spark):
    from hourtally.session import apply_job_conf
    from hourtally.sinks.tables import write_amount_tables
    apply_job_conf(spark)
    root = new_run_dir(spark, "files-test")
    rows = spark.range(100).select(F.col("id").cast("string").alias("user_id"), F.lit("2026030112").alias("hour_key"), F.lit("s").alias("system"), "id")
    write_amount_tables(rows.groupBy("user_id", "hour_key", "system").agg(F.sum("id").alias("amount")), root, "s", 0)
    table = spark.read.parquet(f"{root}/transaction_user_day")
    assert table.count() == 100 and len(table.inputFiles()) < int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_running_totals_make_texts_after_the_sum(spark, sf0001):
    from hourtally.sources.tables import read_table
    from hourtally.streaming.transactions import cumulative_totals
    plan = cumulative_totals(read_table(spark, sf0001, "request_messages"))._jdf.queryExecution().optimizedPlan().toString()
    keys, rest = plan.split("Aggregate [", 1)[1].split("], [", 1)
    results, inputs = rest.split("\n", 1)
    assert "lpad" in results and "lpad" not in keys + inputs


def test_a_decoded_batch_keeps_only_what_its_tables_need(spark, sf0001):
    from hourtally.plans.transaction_job import decode_batch
    from hourtally.sources.tables import read_table
    assert set(decode_batch(read_table(spark, sf0001, "request_messages")).columns) == {
        "topic", "partition", "offset", "value", "user_id", "begintime", "items", "reason"}
