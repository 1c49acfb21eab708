import datetime as dt
import json

from hourtally.sources import kafka as K
from hourtally.streaming.transactions import resume_stream


def test_starting_offsets_json():
    s = K.starting_offsets_json([("txn-requests", 0, 10), ("txn-requests", 2, -2), ("replay", 0, 5)])
    assert json.loads(s) == {"txn-requests": {"0": 10, "2": -2}, "replay": {"0": 5}}


def test_reader_options():
    sub = K.kafka_reader_options("b1:9092,b2:9092", topics=" ops-chat, ops-alerts ,")
    assert sub["subscribe"] == "ops-chat,ops-alerts" and sub["startingOffsets"] == "latest"
    res = K.kafka_reader_options("b1:9092", assign_offsets='{"t": {"0": 3}}', max_offsets_per_trigger=1000)
    assert res["subscribe"] == "t" and res["startingOffsets"] == '{"t": {"0": 3}}'
    assert res["maxOffsetsPerTrigger"] == "1000"


def test_every_partition_has_a_start_and_loss_is_an_error():
    starts = K.with_all_partitions([("t", 1, 40)], [("t", 0), ("t", 1), ("t", 2)])
    assert starts == [("t", 0, -2), ("t", 1, 40), ("t", 2, -2)]
    assert K.kafka_reader_options("b1:9092", assign_offsets=K.starting_offsets_json(starts))["failOnDataLoss"] == "true"


def test_resumed_stream_reads_partitions_without_a_start(spark, monkeypatch):
    monkeypatch.setattr(K, "read_topic_from_offsets", lambda spark, brokers, offsets, most: json.loads(offsets))
    starts = spark.createDataFrame([("t", 1, 40)], "topic string, partition int, start_offset long")
    assert resume_stream(spark, "b1:9092", starts, [("t", 0), ("t", 1), ("t", 2)]) == {"t": {"0": -2, "1": 40, "2": -2}}


def test_topic_records_projection(spark):
    # Made-up Kafka rows, one a tombstone.
    schema = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int")
    ts = dt.datetime(2026, 2, 16, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(b"k", b'{"userId":1}', "t", 0, 5, ts, 0), (None, None, "t", 1, 6, ts, 0)], schema)
    rows = K.topic_records(df).collect()
    assert [tuple(r) for r in rows][0][4] == '{"userId":1}' and rows[1]["value"] is None
    assert K.topic_records(df).columns == ["topic", "partition", "offset", "kafka_ts", "value"]
