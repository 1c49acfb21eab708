"""Corrections, repeats, cohorts and day progress compared with plain walks over the decoded topic."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brute_force import decode
from hourtally.operators.offsets import missing_ranges
from hourtally.plans import corrections, reports, transactions
from hourtally.plans.transaction_job import JobTarget, read_committed, run_transaction_batch
from hourtally.session import new_run_dir

CST = dt.timezone(dt.timedelta(hours=8))
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _time(ms):
    return (EPOCH + dt.timedelta(milliseconds=ms)).astimezone(CST)


def _pad(user):
    return str(user).rjust(10, "0")


@pytest.fixture(scope="module", params=["sf001", "odd"])
def topic(request, spark):
    """(folder, [(place, text, reason, user, begin, items)]) of the whole topic."""
    folder = request.getfixturevalue(request.param)
    return folder, [((r.topic, r.partition, r.offset), r.value, *decode(r.value)) for r in transactions.messages(spark, folder).collect()]


def _newest(spark, folder):
    newest = {}
    for r in spark.read.parquet(f"{folder}/request_corrections.parquet").orderBy("revision").collect():
        newest[r.topic, r.partition, r.offset] = r.value
    return newest


def test_quarantine_replay(spark, topic):
    folder, records = topic
    newest = _newest(spark, folder)
    want = {}
    for place, _, reason, *_ in records:
        if reason:
            new = decode(newest[place])[0] if place in newest else reason
            want[place] = (reason, new, new is None)
    rows = corrections.quarantine_replay(spark, folder).collect()
    assert {(r.topic, r.partition, r.offset): (r.reason, r.new_reason, r.passes) for r in rows} == want and any(w[2] for w in want.values())


def test_recovered_amounts_are_added_once(spark, topic):
    folder, records = topic
    newest, want = _newest(spark, folder), defaultdict(lambda: [0, set()])
    for place, _, reason, *_ in records:
        if reason and place in newest:
            again, user, begin, items = decode(newest[place])
            for system, amount in items if again is None else ():
                group = want[_pad(user), _time(begin).strftime("%Y%m%d%H"), system]
                group[0] += amount
                group[1].add(place)
    want = {k: (amount, len(places)) for k, (amount, places) in want.items()}
    got = {(r.user_id, r.hour_key, r.system): (r.amount, r.requests) for r in corrections.recovered_amounts_job(spark, folder).collect()}
    assert got == want

    target = JobTarget(new_run_dir(spark, "recovery-test"))
    run_transaction_batch(transactions.messages(spark, folder), 0, target)
    total = lambda: read_committed(spark, target, "transaction_user_day").agg({"amount": "sum"}).first()[0]
    before, fixes = total(), spark.read.parquet(f"{folder}/request_corrections.parquet")
    some = corrections.recover_corrected(spark, target, fixes.where("offset % 2 = 0"))
    rest = corrections.recover_corrected(spark, target, fixes)
    assert some and rest and total() == before + sum(amount for amount, _ in want.values())
    assert corrections.recover_corrected(spark, target, fixes) == 0
    assert total() == before + sum(amount for amount, _ in want.values())
    recovered = corrections.read_quarantine(spark, target).where("recovered").count()
    assert recovered == sum(r[2] is not None and r[0] in newest and decode(newest[r[0]])[0] is None for r in records)


def test_repeated_requests_count_once(spark, topic):
    folder, records = topic
    want, seen = defaultdict(lambda: [0, 0]), set()
    for _, text, reason, user, begin, items in records:
        for system, amount in items if reason is None else ():
            want[_pad(user), _time(begin).strftime("%Y%m%d%H"), system][text in seen] += amount
        seen.add(text)
    got = {(r.user_id, r.hour_key, r.system): [r.amount, r.repeated_amount] for r in transactions.repeat_free_totals_job(spark, folder).collect()}
    assert got == want and any(v[1] for v in want.values())


def test_weekly_retention(spark, topic):
    folder, records = topic
    weeks = defaultdict(int)
    for *_, reason, user, begin, items in records:
        if reason is None:
            day = _time(begin).date()
            weeks[user, day - dt.timedelta(day.weekday())] += sum(amount for _, amount in items)
    first = {}
    for user, week in weeks:
        first[user] = min(first.get(user, week), week)
    want = defaultdict(lambda: [0, 0])
    for (user, week), amount in weeks.items():
        group = want[first[user], (week - first[user]).days // 7]
        group[0] += 1
        group[1] += amount
    got = {(r.first_week, r.weeks_later): r for r in reports.weekly_user_retention(spark, folder).collect()}
    assert {k: [r.users, r.amount] for k, r in got.items()} == want
    assert all(r.share == r.users / want[k[0], 0][0] for k, r in got.items())


def test_day_progress(spark, topic):
    folder, records = topic
    hours = defaultdict(int)
    for *_, reason, _, begin, items in records:
        for system, amount in items if reason is None else ():
            hours[system, _time(begin).date(), _time(begin).hour] += amount
    upto = lambda system, day, hour: sum(hours.get((system, day, h), 0) for h in range(hour + 1))
    want = {(s, d.strftime("%Y%m%d"), f"{h:02d}"): (amount, upto(s, d, h), upto(s, d - dt.timedelta(1), h)) for (s, d, h), amount in hours.items()}
    got = {(r.system, r.day_key, r.hour): (r.amount, r.day_to_date, r.previous_day_to_date) for r in reports.system_day_progress(spark, folder).collect()}
    assert got == want


def test_no_messages_give_empty_totals(spark, sf0001, tmp_path):
    empty = spark.read.parquet(f"{sf0001}/request_messages.parquet").limit(0)
    empty.write.parquet(f"{tmp_path}/request_messages.parquet")
    assert transactions.amount_totals_job(spark, str(tmp_path)).isEmpty()
    deltas = transactions.user_day_deltas(spark, str(tmp_path))
    assert deltas.isEmpty() and deltas.columns == ["user_id", "day", "amount"]


def test_four_total_tables(spark, topic):
    folder, _ = topic
    got = {r.grain: (r.n, r.total) for r in transactions.amount_totals_job(spark, folder).groupBy("grain").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")).collect()}
    for grain in ("user_hour", "user_day", "user_system_hour", "user_system_day"):
        want = getattr(transactions, f"{grain}_totals")(spark, folder).agg(F.count(F.lit(1)), F.sum("amount")).first()
        assert got[grain] == tuple(want)


def test_gaps_across_ranges(spark):
    offsets = [3, 4, 9, 10, 11, 30, 31, 31, 59, 60]
    records = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in offsets], "topic string, partition int, offset long")
    want = {(p, a, b) for p in (0, 1) for a, b in ((5, 9), (12, 30), (32, 59))}
    for width in (1, 10, 1000):
        assert {(r.partition, r.from_offset, r.until_offset) for r in missing_ranges(records, width).collect()} == want
