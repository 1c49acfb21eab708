"""Sessions, users online and uncovered refunds compared with plain walks over the decoded topic."""

from collections import defaultdict

import pytest

from hourtally.operators import sessions as S
from hourtally.plans import reports, transactions

HOUR = 3_600_000


def _walk(requests):
    """[(user, start, end, requests, amount)] of (user, begin, end, amount) rows, one after another."""
    out = []
    for user, begin, end, amount in sorted(requests, key=lambda r: r[:2]):
        end = begin if end is None else max(begin, end)
        if out and out[-1][0] == user and begin - out[-1][2] <= 1_800_000:
            last = out[-1]
            out[-1] = (user, last[1], max(last[2], end), last[3] + 1, last[4] + amount)
        else:
            out.append((user, begin, end, 1, amount))
    return out


def _peaks(requests):
    online = _walk(requests)
    peaks = {}
    for hour in {(begin + 8 * HOUR) // HOUR for _, begin, _, _ in requests}:
        first = hour * HOUR - 8 * HOUR
        here = [(s, e) for _, s, e, _, _ in online if s < first + HOUR and e >= first]
        moments = {first} | {s for s, _ in here if s >= first}
        peaks[hour] = max((sum(s <= m <= e for s, e in here), -m) for m in moments)
    return {(n, -m) for n, m in peaks.values()}


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def topic(request, spark):
    folder = request.getfixturevalue(request.param)
    valid = transactions.valid_requests(spark, folder).collect()
    return folder, [(r.user_id, r.begintime, r.endtime, sum(i.amount for i in r["items"])) for r in valid]


def test_sessions_of_the_topic(spark, topic):
    folder, requests = topic
    assert sorted(map(tuple, reports.user_sessions(spark, folder).collect())) == sorted(_walk(requests))


def test_users_online_in_the_topic(spark, topic):
    folder, requests = topic
    rows = reports.peak_online_users_by_hour(spark, folder).collect()
    assert {(r.peak_users, r.peak_at) for r in rows} == _peaks(requests) and len(rows) == len({r.hour_key for r in rows})


def test_pauses_ties_and_long_visits(spark):
    """Made-up requests: pauses of exactly the limit and one more, a long request over short ones, times before 1970."""
    pause = S.PAUSE_MS
    requests = [(1, 0, None, 5), (1, pause, 0, 5), (1, 2 * pause + 1, None, 1), (2, -5, 10 * HOUR, 0), (2, 7, 8, -3), (2, 9 * HOUR, None, 2),
                (2, 10 * HOUR + pause, None, 2), (3, HOUR - 1, HOUR, 1), (4, HOUR + 1, 2**63 - 1, 1), (5, 30 * HOUR, None, 1), (5, 30 * HOUR, None, 1)]
    valid = spark.createDataFrame([(u, b, e, [(None, a)]) for u, b, e, a in requests],
                                  "user_id long, begintime long, endtime long, items array<struct<system: string, amount: long>>")
    visited = S.visits(valid)
    assert sorted(map(tuple, S.sessions(visited).collect())) == sorted(_walk(requests))
    assert {(r.peak_users, r.peak_at) for r in S.peak_online(visited).collect()} == _peaks(requests)
    assert S.peak_online(S.visits(valid.limit(0))).isEmpty()


@pytest.mark.parametrize("table", ["sf0001", "odd"])
def test_uncovered_refunds(spark, table, request):
    folder = request.getfixturevalue(table)
    texts = {}
    for r in transactions.messages(spark, folder).collect():
        place = (r.topic, r.partition, r.offset)
        texts[r.value] = min(place, texts.get(r.value, place))
    counted = set(texts.values())
    items = [r for r in transactions.explode_items(spark, folder).collect() if (r.topic, r.partition, r.offset) in counted]
    groups = defaultdict(list)
    for r in items:
        groups[r.user_id, r.system].append(r)
    want = set()
    for group in groups.values():
        for r in group:
            known = [o.amount for o in group if o.begintime <= r.begintime]
            paid, refunded = sum(a for a in known if a > 0), -sum(a for a in known if a < 0)
            if r.amount < 0 and refunded > paid:
                want.add((*r, paid, refunded))
    got = reports.uncovered_refunds(spark, folder)
    assert got.columns == [*items[0].__fields__, "paid", "refunded"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want)) and want
