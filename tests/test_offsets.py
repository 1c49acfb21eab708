from hourtally.operators import offsets as O

MSG = "topic string, partition int, offset bigint"
STORED = "groupid string, topic string, partitionid int, offset bigint"


def _bounds(spark):
    return spark.createDataFrame([("t", 0, 5, 20), ("t", 1, 0, 9), ("t", 2, 0, 3)],
                                 "topic string, partition int, earliest_offset bigint, end_offset bigint")


def test_resume_offsets(spark):
    none = spark.createDataFrame([], STORED)
    got = {r["partition"]: (r["start_offset"], r["source"]) for r in O.resume_offsets(_bounds(spark), none, "g").collect()}
    assert got == {0: (5, "earliest"), 1: (0, "earliest"), 2: (0, "earliest")}
    stored = spark.createDataFrame([("g", "t", 0, 10), ("g", "t", 1, 7), ("other", "t", 2, 2), ("g", "t", 0, 12),
                                    ("g", "t", 9, 1)], STORED)
    got = {r["partition"]: (r["start_offset"], r["source"]) for r in O.resume_offsets(_bounds(spark), stored, "g").collect()}
    assert got == {0: (10, "stored"), 1: (7, "stored"), 2: (0, "earliest")}
    expired = spark.createDataFrame([("g", "t", 0, 2)], STORED)
    got = {r["partition"]: r["source"] for r in O.resume_offsets(_bounds(spark), expired, "g").collect()}
    assert got[0] == "earliest"


def test_commit_replaces_only_read_partitions(spark):
    batch = spark.createDataFrame([("t", 0, o) for o in range(10, 15)], MSG)
    ranges = O.offset_ranges(batch)
    assert [tuple(r) for r in ranges.collect()] == [("t", 0, 10, 15, 5)]
    stored = spark.createDataFrame([("g", "t", 0, 10), ("g", "t", 0, 11), ("g", "t", 1, 7), ("h", "t", 0, 3),
                                    ("h", "t", 0, 3)], STORED)
    got = sorted(tuple(r) for r in O.upsert_offsets(stored, ranges, "g").collect())
    assert got == [("g", "t", 0, 15), ("g", "t", 1, 7), ("h", "t", 0, 3), ("h", "t", 0, 3)]
