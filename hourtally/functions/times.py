"""Date and time columns for reporting in China Standard Time.

Reports cut hours and days in Asia/Shanghai wall time. China has kept UTC+8
all year since 1991, so the conversion is a fixed offset and every function
here is written with integer arithmetic and ``TIMESTAMP_NTZ`` values. None of
them depends on the session time zone: results are the same on a cluster set
to UTC, New York or Shanghai.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Asia/Shanghai offset from UTC in milliseconds (UTC+8, no daylight saving).
CST_OFFSET_MS = 8 * 3600 * 1000
MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# Epoch-millisecond range whose Shanghai wall time lies in years 1 to 9999.
MIN_REPORT_MS = -62_135_596_800_000 - CST_OFFSET_MS
MAX_REPORT_MS = 253_402_300_800_000 - CST_OFFSET_MS - 1

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column, n: int) -> Column:
    """Exact floor division of a long column by a positive constant."""
    x = x.cast("bigint")
    return F.call_function("div", x, F.lit(n)) - F.when(x % F.lit(n) < 0, 1).otherwise(0)


def in_report_range(ms: Column | str) -> Column:
    """True when epoch milliseconds fall in years 1 to 9999 of Shanghai time."""
    m = _col(ms)
    return m.between(F.lit(MIN_REPORT_MS), F.lit(MAX_REPORT_MS))


def wall_clock_from_millis(ms: Column | str, offset_ms: int = CST_OFFSET_MS) -> Column:
    """Epoch milliseconds as a zone-free wall-clock ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MILLISECOND", _col(ms) + F.lit(offset_ms), F.expr(_NTZ_EPOCH))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of an instant (``TIMESTAMP``)."""
    return F.unix_micros(_col(ts))


def ntz_epoch_micros(ts_ntz: Column | str) -> Column:
    """Microseconds since the epoch of a ``TIMESTAMP_NTZ`` read as UTC.

    Built from the value's date and clock fields, which do not depend on the
    session time zone (a cast to ``TIMESTAMP`` would).
    """
    t = _col(ts_ntz)
    day_us = F.unix_date(t.cast("date")).cast("bigint") * F.lit(86_400_000_000)
    clock_us = (F.hour(t).cast("bigint") * F.lit(3_600_000_000) + F.minute(t).cast("bigint") * F.lit(60_000_000)
                + (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("bigint"))
    return day_us + clock_us


def ntz_epoch_millis(ts_ntz: Column | str) -> Column:
    """Epoch milliseconds of a ``TIMESTAMP_NTZ`` read as UTC, microseconds cut."""
    us = ntz_epoch_micros(ts_ntz)
    whole = (us - F.pmod(us, F.lit(1000))).cast("decimal(20,0)")
    return (whole / F.lit(1000)).cast("bigint")


def wall_clock_from_instant(ts: Column | str, offset_ms: int = CST_OFFSET_MS) -> Column:
    """An instant (``TIMESTAMP``) as zone-free Shanghai wall time."""
    return F.timestamp_add("MICROSECOND", epoch_micros(ts) + F.lit(offset_ms * 1000),
                           F.expr(_NTZ_EPOCH))


def local_date_from_millis(ms: Column | str, offset_ms: int = CST_OFFSET_MS) -> Column:
    """The Shanghai calendar date of epoch milliseconds."""
    return F.date_from_unix_date(floor_div(_col(ms) + F.lit(offset_ms), MS_PER_DAY).cast("int"))


def local_date_from_instant(ts: Column | str, offset_ms: int = CST_OFFSET_MS) -> Column:
    """The Shanghai calendar date of an instant."""
    us = epoch_micros(ts) + F.lit(offset_ms * 1000)
    return F.date_from_unix_date(floor_div(us, MS_PER_DAY * 1000).cast("int"))


def _digits(day: Column, *hour: Column) -> Column:
    """A date, and an hour if given, as one text: four digits for the year and two for each other field.

    Making the text from one number takes a fraction of the time that ``format_string`` takes;
    that is left for years that do not have four digits.
    """
    fields = (F.month(day), F.dayofmonth(day), *hour)
    number = F.year(day).cast("bigint")
    for field in fields:
        number = number * 100 + field
    text = F.lpad(number.cast("string"), 4 + 2 * len(fields), "0")
    other = F.format_string("%04d" + "%02d" * len(fields), F.year(day), *fields)
    return F.when(day.isNotNull(), F.when(F.year(day).between(0, 9999), text).otherwise(other))


def ymd_key(d: Column) -> Column:
    """A date as ``yyyyMMdd``, built from its fields."""
    return _digits(d)


def hour_number(ms: Column | str, offset_ms: int = CST_OFFSET_MS) -> Column:
    """Whole local hours since 1970-01-01 00:00 local time: a compact numeric hour key."""
    return floor_div(_col(ms) + F.lit(offset_ms), MS_PER_HOUR)


def hour_key_from_number(hours: Column | str) -> Column:
    """The ``yyyyMMddHH`` text of an hour number from ``hour_number``."""
    h = _col(hours)
    return _digits(F.date_from_unix_date(floor_div(h, 24).cast("int")), F.pmod(h, F.lit(24)))


def hour_key(ms: Column | str, offset_ms: int = CST_OFFSET_MS) -> Column:
    """Epoch milliseconds as a ``yyyyMMddHH`` Shanghai hour key; null when null."""
    return hour_key_from_number(hour_number(ms, offset_ms))


def day_key_from_millis(ms: Column | str, offset_ms: int = CST_OFFSET_MS) -> Column:
    """Epoch milliseconds as a ``yyyyMMdd`` Shanghai day key."""
    return ymd_key(local_date_from_millis(ms, offset_ms))


def with_hour_key(df: DataFrame, ms_col: str, out_col: str = "hour_key") -> DataFrame:
    """Add the Shanghai ``yyyyMMddHH`` hour key of an epoch-millisecond column."""
    return df.withColumn(out_col, hour_key(ms_col))


# ---------------------------------------------------------------- strict parsing

_DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strict_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` strictly after trimming U+0020; null when it is not a real date."""
    s = F.trim(_col(text))
    return F.when(s.rlike(_DAY_SHAPE), F.try_to_date(s, "yyyy-MM-dd"))


def strict_datetime_parts(text: Column | str) -> tuple[Column, Column, Column, Column]:
    """Parse ``yyyy-MM-dd HH:mm:ss`` strictly; returns (date, hour, minute, second)."""
    s = F.trim(_col(text))
    ok_shape = s.rlike(_TIME_SHAPE)
    h = F.substring(s, 12, 2).cast("int")
    mi = F.substring(s, 15, 2).cast("int")
    se = F.substring(s, 18, 2).cast("int")
    d = F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")
    ok = ok_shape & d.isNotNull() & (h <= 23) & (mi <= 59) & (se <= 59)
    return (F.when(ok, d), F.when(ok, h), F.when(ok, mi), F.when(ok, se))


def reformat_time_text(text: Column | str, in_pattern: str, out_pattern: str) -> Column:
    """Parse text with one Spark datetime pattern and write it with another; null when it does not parse.

    The text is trimmed of U+0020 first and must match the whole pattern
    (Spark's parser is strict: no rolled-over dates, no trailing text). Both
    sides use the session zone, so run free patterns in a UTC session.
    """
    parsed = F.try_to_timestamp(F.trim(_col(text)), F.lit(in_pattern))
    return F.date_format(parsed, out_pattern)


def shift_day_text(text: Column | str, days: int, in_pattern: str = "yyyy-MM-dd",
                   out_pattern: str = "yyyy-MM-dd") -> Column:
    """Typed day text moved by ``days`` calendar days and rewritten; null when it does not parse."""
    d = F.try_to_date(F.trim(_col(text)), in_pattern)
    return F.date_format(F.date_add(d, days), out_pattern)


def normalize_time_strings(df: DataFrame, day_col: str = "day_text", time_col: str = "time_text",
                           day_out: str = "day_key", minute_out: str = "minute_key") -> DataFrame:
    """Rewrite strict ``yyyy-MM-dd`` and ``yyyy-MM-dd HH:mm:ss`` text as compact keys.

    Anything that is not exactly that shape, or not a real date and time,
    becomes null instead of rolling over to another day.
    """
    d = strict_date(day_col)
    td, th, tm, _ = strict_datetime_parts(time_col)
    return (df.withColumn(day_out, ymd_key(d))
              .withColumn(minute_out, F.concat(ymd_key(td), F.format_string("%02d%02d", th, tm))))


# ---------------------------------------------------------------- labels and keys

def with_time_labels(df: DataFrame, ts_col: str = "created_at") -> DataFrame:
    """Add display labels of an instant in Shanghai wall time."""
    t = wall_clock_from_instant(ts_col)
    y, mo, d = F.year(t), F.month(t), F.dayofmonth(t)
    hh, mi, ss = F.hour(t), F.minute(t), F.second(t)
    return (df.withColumn("day_label", F.format_string("%04d-%02d-%02d", y, mo, d))
              .withColumn("time_label", F.format_string("%04d-%02d-%02d %02d:%02d:%02d", y, mo, d, hh, mi, ss))
              .withColumn("hm_label", F.format_string("%02d:%02d", hh, mi))
              .withColumn("dotted_label", F.format_string("%04d.%02d.%02d", y, mo, d)))


# The one pattern whose label gets three more zeros after the milliseconds.
MILLIS_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"


def format_label(ts: Column | str, pattern: str) -> Column:
    """An instant as Shanghai wall time in a free Spark datetime pattern.

    Null gives the empty string. The exact pattern ``yyyy-MM-dd HH:mm:ss.SSS``
    gets ``000`` appended, the six-digit fraction dashboards expect. Free
    patterns are formatted from the zone-free wall clock; run them in a UTC
    session, where no daylight-saving gap can shift a wall time.
    """
    text = F.date_format(wall_clock_from_instant(ts), pattern)
    if pattern == MILLIS_PATTERN:
        text = F.concat(text, F.lit("000"))
    return F.coalesce(text, F.lit(""))


def slice_key(key: Column | str, start: int, length: int) -> Column:
    """Characters ``start..start+length-1`` of a compact key.

    Empty string when the key is null or empty, null when it is too short.
    """
    k = _col(key)
    return (F.when(k.isNull() | (F.length(k) == 0), F.lit(""))
             .when(F.length(k) < start + length - 1, F.lit(None).cast("string"))
             .otherwise(F.substring(k, start, length)))


def split_time_keys(df: DataFrame, minute_col: str = "minute_key", hour_col: str = "hour_key") -> DataFrame:
    """Derive day, hour, minute and month keys from ``yyyyMMddHHmm`` and ``yyyyMMddHH`` keys."""
    return df.select(
        *[c for c in df.columns if c not in (minute_col, hour_col)],
        slice_key(minute_col, 1, 8).alias("day_key"),
        slice_key(minute_col, 1, 10).alias("hour_key_m"),
        slice_key(minute_col, 9, 2).alias("hour"),
        slice_key(minute_col, 11, 2).alias("minute"),
        slice_key(hour_col, 1, 6).alias("month_key"),
        slice_key(hour_col, 7, 2).alias("day"),
    )


def report_week(d: Column) -> tuple[Column, Column]:
    """The reporting week of a date: (year, week number).

    Weeks run Monday to Sunday and week 1 holds 1 January: the week is named
    after the Sunday that ends it, numbered by that Sunday's day of the year.
    These are not ISO weeks (2020-12-28 falls in week 1 of 2021).
    """
    sunday = F.date_add(d, F.lit(6) - F.weekday(d))
    return F.year(sunday), F.floor((F.dayofyear(sunday) - 1) / 7).cast("int") + 1


def week_label(d: Column, padded: bool = True) -> Column:
    """The reporting week as ``2019_05`` (padded) or ``2019_5``."""
    y, w = report_week(d)
    return F.when(d.isNotNull(), F.format_string("%d_%02d" if padded else "%d_%d", y, w))


def with_calendar(df: DataFrame, day_col: str = "day_text") -> DataFrame:
    """Add the reporting week, padded and plain, and the month length of a typed day."""
    d = strict_date(day_col)
    return (df.withColumn("week_padded", week_label(d, True))
              .withColumn("week_plain", week_label(d, False))
              .withColumn("month_days", F.dayofmonth(F.last_day(d))))


def with_day_bounds(df: DataFrame, ts_col: str = "created_at") -> DataFrame:
    """Add the start and end of the Shanghai day of an instant."""
    d = local_date_from_instant(ts_col)
    start = d.cast("timestamp_ntz")
    return (df.withColumn("day_start", start)
              .withColumn("day_end", F.timestamp_add("SECOND", F.lit(86_399), start))
              .withColumn("day_end_ms", F.timestamp_add("MILLISECOND", F.lit(86_399_999), start))
              .withColumn("day_start_ms",
                          F.unix_date(d).cast("bigint") * F.lit(MS_PER_DAY) - F.lit(CST_OFFSET_MS)))


def iso_date(d: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text, built from its fields."""
    return F.when(d.isNotNull(), F.format_string("%04d-%02d-%02d", F.year(d), F.month(d), F.dayofmonth(d)))


_FIXED_UNITS_MS = {"s": 1000, "m": 60_000, "h": 3_600_000, "d": 86_400_000}


def shift_millis(ms: Column | str, n: int, unit: str) -> Column:
    """Epoch milliseconds moved by ``n`` fixed-length units: ``s``, ``m``, ``h`` or ``d``.

    The unit is case-insensitive; any other letter means days.
    """
    step = _FIXED_UNITS_MS.get(unit.lower(), _FIXED_UNITS_MS["d"])
    return _col(ms) + F.lit(n * step)


def shift_times(df: DataFrame) -> DataFrame:
    """Move times by fixed lengths and typed days by calendar months and days."""
    d = strict_date("day_text")
    return (df.withColumn("plus_36h", F.timestamp_micros(F.unix_micros("created_at") + 36 * 3_600_000_000))
              .withColumn("month_later", iso_date(F.add_months(d, 1)))
              .withColumn("week_earlier", iso_date(F.date_sub(d, 7)))
              .withColumn("begin_plus_90m", shift_millis("begin_ms", 90, "m")))


def with_durations(df: DataFrame, begin_col: str = "begin_ms", end_col: str = "end_ms") -> DataFrame:
    """Measure intervals in seconds, rounded-up minutes, elapsed days and calendar days."""
    b, e = F.col(begin_col), F.col(end_col)
    ms = e - b
    either_null = b.isNull() | e.isNull()
    minutes = F.ceil(ms.cast("decimal(20,0)") / F.lit(60_000)).cast("bigint")
    cal = F.datediff(local_date_from_millis(e), local_date_from_millis(b)) + 1
    return (df.withColumn("seconds", F.expr(f"({end_col} - {begin_col}) div 1000"))
              .withColumn("minutes", minutes)
              .withColumn("elapsed_days", F.coalesce(F.expr(f"({end_col} - {begin_col}) div 86400000"),
                                                     F.lit(0).cast("bigint")))
              .withColumn("calendar_days", F.when(either_null, F.lit(-1)).when(e >= b, cal)))


def _wall_to_instant(wall: str, offset_ms: int = CST_OFFSET_MS) -> _dt.datetime:
    naive = _dt.datetime.fromisoformat(wall)
    return (naive - _dt.timedelta(milliseconds=offset_ms)).replace(tzinfo=_dt.timezone.utc)


def filter_time_range(df: DataFrame, ts_col: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Keep rows whose instant lies in an inclusive range given as Shanghai wall time.

    Bounds are literals, so the comparison is pushed into the Parquet scan.
    A missing bound leaves that side open; a start after the end is an error.
    """
    lo = _wall_to_instant(start) if start else None
    hi = _wall_to_instant(end) if end else None
    if lo is not None and hi is not None and lo > hi:
        raise ValueError(f"range start {start} is after its end {end}")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(ts_col) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(ts_col) <= F.lit(hi))
    return df.where(cond)


def same_local_day(a: Column, b: Column) -> Column:
    """True when two instants fall on the same Shanghai date."""
    return local_date_from_instant(a) == local_date_from_instant(b)


def with_next_period(df: DataFrame, ts_col: str = "created_at", n: int = 1) -> DataFrame:
    """Add the start of the day, week, month and year ``n`` periods after the Shanghai date.

    The next week starts on the Monday after the current Sunday-first week.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    d = local_date_from_instant(ts_col)
    return (df.withColumn("next_day", F.date_add(d, n))
              .withColumn("next_week", F.date_add(d, F.lit(7 * n + 2) - F.dayofweek(d)))
              .withColumn("next_month", F.add_months(F.trunc(d, "MM"), n))
              .withColumn("next_year", F.add_months(F.trunc(d, "YEAR"), 12 * n)))
