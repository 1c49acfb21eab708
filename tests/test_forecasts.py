"""The forecast's rows, its error beside repeating the day before, and its independence of later records."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hourtally.functions.times import local_date_from_instant
from hourtally.operators import requests as R
from hourtally.plans import transactions as T
from hourtally.plans.forecasts import amount_forecast_job, write_forecasts
from hourtally.session import new_run_dir

CST = dt.timedelta(hours=8)
EPOCH = dt.datetime(1970, 1, 1)


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_forecast_beats_the_day_before(spark, table, request):
    folder = request.getfixturevalue(table)
    valid = R.valid_requests(T.decoded(spark, folder, keep=("kafka_ts",)))
    items = R.explode_items(valid, keep=("kafka_ts",)).select("system", "begintime", "amount", local_date_from_instant("kafka_ts").alias("day")).collect()
    moved, parts, seen = defaultdict(int), defaultdict(int), {}
    for r in items:
        at = EPOCH + dt.timedelta(milliseconds=r.begintime) + CST
        moved[at.date(), at.hour, r.system] += r.amount
        if r.day <= at.date():
            parts[at.date(), at.hour, r.system] += r.amount
        seen[r.system] = min(r.day, seen.get(r.system, r.day))
    topic = T.messages(spark, folder).where("topic = 'txn-requests'")
    days = [r.day for r in topic.select(local_date_from_instant("kafka_ts").alias("day")).distinct().collect()]
    want = {(d.strftime("%Y%m%d"), f"{h:02d}", s): (moved.get((d, h, s), 0), parts.get((d - dt.timedelta(1), h, s), 0))
            for d in days for s in seen if seen[s] < d for h in range(24)}
    rows = amount_forecast_job(spark, folder).collect()
    got = {(r.day_key, r.hour, r.system): r for r in rows}
    assert len(rows) == len(got) and {k: r.amount for k, r in got.items()} == {k: amount for k, (amount, _) in want.items()}
    assert all(r.expected is not None for r in rows)
    error = sum(abs(r.amount - r.expected) for r in rows)
    assert error <= 0.95 * sum(abs(amount - before) for amount, before in want.values())
    assert abs(sum(r.expected for r in rows) - sum(r.amount for r in rows)) <= 0.2 * sum(r.amount for r in rows)


def test_later_records_change_no_forecast(spark, sf0001, tmp_path):
    day = dt.date(2026, 3, 2)
    T.messages(spark, sf0001).where(local_date_from_instant("kafka_ts") < F.lit(day)).write.parquet(f"{tmp_path}/request_messages.parquet")
    forecasts = [{(r.day, r.hour, r.system): r.expected for r in write_forecasts(spark, folder, new_run_dir(spark, "forecast-test"))[0].collect()}
                 for folder in (str(tmp_path), sf0001)]
    early, late = forecasts
    assert max(k[0] for k in early) == day
    assert early == pytest.approx({k: v for k, v in late.items() if k[0] <= day})


def test_no_records_give_no_forecast(spark, sf0001, tmp_path):
    T.messages(spark, sf0001).limit(0).write.parquet(f"{tmp_path}/request_messages.parquet")
    assert amount_forecast_job(spark, str(tmp_path)).isEmpty()
