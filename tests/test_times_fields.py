import datetime as dt

from pyspark.sql import functions as F

from hourtally.functions import fields as FL
from hourtally.functions import times as TM


def _one(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def test_pad_ids(spark):
    df = _one(spark, "user_ref string", [("1001",), ("1 2",), (None,), ("-5",), ("12345678901",), ("+12",), ("",)])
    got = [r[0] for r in FL.pad_ids(df).select("user_key").collect()]
    assert got == ["0000001001", "0000000012", "0000000000", "00000000-5", "12345678901", "0000000+12", "0000000000"]


def test_strict_long_and_blank(spark):
    # Made-up dirty inputs: padding, fractions, overflow, Arabic-Indic digits, commas, a tab.
    df = _one(spark, "s string", [("+12",), (" 12 ",), ("1.5",), ("9223372036854775808",), (None,),
                                  ("١٢",), ("-9223372036854775808",), ("1,000",), ("\t",)])
    rows = df.select(FL.strict_long("s").alias("n"), FL.is_blank("s").alias("b")).collect()
    assert [r["n"] for r in rows] == [12, 0, 0, 0, 0, 12, -9223372036854775808, 0, 0]
    assert [r["b"] for r in rows] == [False, False, False, False, True, False, False, False, False]


def test_normalize_time_strings(spark):
    df = _one(spark, "day_text string, time_text string", [
        ("2019-02-30", "2019-02-28 24:00:00"), (" 2019-07-28 ", "2019-07-28 10:45:59"),
        ("2019-7-2", "2019-07-28 10:45:59.123"), ("2019-13-01", "2019-07-28")])
    rows = TM.normalize_time_strings(df).collect()
    assert [(r["day_key"], r["minute_key"]) for r in rows] == [
        (None, None), ("20190728", "201907281045"), (None, None), (None, None)]


def test_split_time_keys(spark):
    df = _one(spark, "minute_key string, hour_key string", [("201907281045", "2019072810"), ("", None), ("2019", "20")])
    rows = TM.split_time_keys(df).collect()
    assert tuple(rows[0]) == ("20190728", "2019072810", "10", "45", "201907", "28")
    assert tuple(rows[1]) == ("", "", "", "", "", "")
    assert tuple(rows[2]) == (None, None, None, None, None, None)


def test_with_calendar_weeks(spark):
    days = ["2014-12-28", "2014-12-29", "2020-12-28", "2021-01-04", "2023-12-31", "2020-02-03"]
    df = _one(spark, "day_text string", [(d,) for d in days])
    rows = TM.with_calendar(df).collect()
    assert [r["week_padded"] for r in rows] == ["2014_52", "2015_01", "2021_01", "2021_02", "2023_53", "2020_06"]
    assert rows[-1]["week_plain"] == "2020_6" and rows[-1]["month_days"] == 29


def test_day_bounds_and_next_period(spark):
    # 2019-07-27 15:00 in Shanghai is 07:00 UTC; 2019-07-27 is a Saturday.
    ts = dt.datetime(2019, 7, 27, 7, 0, tzinfo=dt.timezone.utc)
    df = _one(spark, "created_at timestamp", [(ts,)])
    r = TM.with_day_bounds(df).first()
    assert (str(r["day_start"]), str(r["day_end"]), str(r["day_end_ms"])) == (
        "2019-07-27 00:00:00", "2019-07-27 23:59:59", "2019-07-27 23:59:59.999000")
    assert r["day_start_ms"] == 1564156800000
    n = TM.with_next_period(df).first()
    assert (str(n["next_day"]), str(n["next_week"]), str(n["next_month"]), str(n["next_year"])) == (
        "2019-07-28", "2019-07-29", "2019-08-01", "2020-01-01")
    sunday = _one(spark, "created_at timestamp", [(ts + dt.timedelta(days=1),)])
    assert str(TM.with_next_period(sunday).first()["next_week"]) == "2019-08-05"


def test_shift_and_durations(spark):
    df = _one(spark, "created_at timestamp, day_text string, begin_ms bigint, end_ms bigint", [
        (dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc), "2019-01-31", None, None),
        (dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc), "2019-02-28",
         # 23:59:00 to 00:01:40 the next day, Shanghai time
         1564156800000 - 60_000, 1564156800000 + 100_000)])
    s = TM.shift_times(df).collect()
    assert [r["month_later"] for r in s] == ["2019-02-28", "2019-03-28"]
    assert s[0]["begin_plus_90m"] is None
    d = TM.with_durations(df).collect()
    assert (d[1]["seconds"], d[1]["minutes"], d[1]["elapsed_days"], d[1]["calendar_days"]) == (160, 3, 0, 2)
    assert (d[0]["seconds"], d[0]["minutes"], d[0]["elapsed_days"], d[0]["calendar_days"]) == (None, None, 0, -1)


def test_filter_time_range_bounds(spark):
    import pytest
    df = _one(spark, "created_at timestamp", [(dt.datetime(2026, 2, 19, 16, 0, tzinfo=dt.timezone.utc),),
                                              (dt.datetime(2026, 2, 19, 15, 59, 59, tzinfo=dt.timezone.utc),)])
    assert TM.filter_time_range(df, "created_at", "2026-02-20 00:00:00", None).count() == 1
    with pytest.raises(ValueError):
        TM.filter_time_range(df, "created_at", "2026-03-01 00:00:00", "2026-02-01 00:00:00")


def test_hour_key_ignores_session_zone(spark):
    df = _one(spark, "ms bigint", [(1564156800000,), (1564156799999,), (None,)])
    before = [r[0] for r in df.select(TM.hour_key("ms")).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [r[0] for r in df.select(TM.hour_key("ms")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == ["2019072700", "2019072623", None]


def test_extract_and_export_json(spark):
    # Made-up attribute texts, some deliberately malformed.
    df = _one(spark, "attrs string", [('{"channel": "app", "retry": 1, "note": "ok"}',), ("{'channel': 'web'}",),
                                      ('{"channel": {"a": 1}, "retry": "1", "channel": "x"}',), ("[1]",), (None,),
                                      ('{"Channel": "app", "retry": 2.0}',), ('{"channel": null',),
                                      ('{"channel": {"b": 1, "a": [1, 2.50]}, "retry": 7}',),
                                      ('{"channel": "app"} more',), ('{"channel": "app"} ',)])
    rows = FL.extract_json_fields(df).collect()
    assert [(r["channel"], r["retry"], r["key_count"]) for r in rows] == [
        ("app", 1, 3), ("web", None, 1), ("x", None, 2), (None, None, None), (None, None, None),
        (None, None, 2), (None, None, None), ('{"b":1,"a":[1,2.5]}', 7, 2),
        (None, None, None), ("app", None, 1)]
    ex = _one(spark, "a bigint, b string", [(1, 'q"\\\n'), (None, None)])
    assert [r[0] for r in FL.export_json(ex, ("a", "b")).select("json").collect()] == [
        '{"a":1,"b":"q\\"\\\\\\n"}', '{"a":null,"b":null}']


def test_ntz_epoch_ignores_session_zone(spark):
    # A summer and a winter wall time, read as UTC.
    df = _one(spark, "t timestamp_ntz", [(dt.datetime(2024, 7, 1, 12, 30, 5, 123456),),
                                         (dt.datetime(2024, 1, 1, 0, 0, 0, 999),), (dt.datetime(1969, 12, 31, 23, 59, 59, 999999),)])
    want = [1719837005123, 1704067200000, -1]
    for zone in ("UTC", "America/New_York", "Asia/Shanghai"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert [r[0] for r in df.select(TM.ntz_epoch_millis("t")).collect()] == want, zone
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_json_list(spark):
    df = _one(spark, "t string", [("[1, 'a', {\"k\": 2}]",), ("{}",), (None,), ("[",)])
    rows = df.select(F.transform(FL.lenient_json_list("t"), FL.variant_as_text).alias("x")).collect()
    assert [r["x"] for r in rows] == [["1", "a", '{"k":2}'], None, None, None]


def test_shift_millis_units_and_same_day(spark):
    df = _one(spark, "ms bigint", [(0,), (None,)])
    got = df.select(*[TM.shift_millis("ms", 2, u).alias(u) for u in ("s", "M", "h", "D", "x")]).collect()
    assert tuple(got[0]) == (2000, 120_000, 7_200_000, 172_800_000, 172_800_000)
    assert tuple(got[1]) == (None,) * 5
    # 15:59 and 16:01 UTC on the same date fall on different Shanghai dates.
    a = dt.datetime(2019, 7, 27, 15, 59, tzinfo=dt.timezone.utc)
    b = dt.datetime(2019, 7, 27, 16, 1, tzinfo=dt.timezone.utc)
    pair = _one(spark, "a timestamp, b timestamp", [(a, b), (b, b + dt.timedelta(hours=7))])
    assert [r[0] for r in pair.select(TM.same_local_day(F.col("a"), F.col("b"))).collect()] == [False, True]


def test_format_label(spark):
    ts = dt.datetime(2019, 7, 27, 7, 5, 9, 123000, tzinfo=dt.timezone.utc)
    df = _one(spark, "t timestamp", [(ts,), (None,)])
    rows = df.select(TM.format_label("t", "yyyy-MM-dd HH:mm:ss.SSS").alias("a"),
                     TM.format_label("t", "yyyy/MM/dd HH").alias("b")).collect()
    assert tuple(rows[0]) == ("2019-07-27 15:05:09.123000", "2019/07/27 15")
    assert tuple(rows[1]) == ("", "")


def test_reformat_and_shift_day_text(spark):
    df = _one(spark, "s string", [("2019/07/28 10:45",), (" 2019/02/30 10:45 ",), ("2019/07/28 10:45x",), (None,)])
    got = [r[0] for r in df.select(TM.reformat_time_text("s", "yyyy/MM/dd HH:mm", "yyyyMMddHHmm")).collect()]
    assert got == ["201907281045", None, None, None]
    days = _one(spark, "s string", [("2019-12-31",), ("2019-02-30",), (None,)])
    got = [r[0] for r in days.select(TM.shift_day_text("s", 1, out_pattern="yyyyMMdd")).collect()]
    assert got == ["20200101", None, None]
