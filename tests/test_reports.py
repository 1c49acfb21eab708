"""Report queries compared with pandas computations over the plain-Python decoder's output."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pandas as pd
import pytest

from brute_force import REQUEST_KEYS, ITEM_KEYS, decode
from hourtally.plans import reports as RP
from hourtally.plans import transactions as T

CST = dt.timezone(dt.timedelta(hours=8))
NULL_SYSTEM = "\u2400null"  # stands for the null system in pandas group keys


def _hour_key(ms):
    t = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)
    return t.astimezone(CST).strftime("%Y%m%d%H")


def _pad(u):
    s = str(u)
    return s if len(s) >= 10 else "0" * (10 - len(s)) + s


@pytest.fixture(scope="module")
def truth(spark, sf001):
    rows = T.messages(spark, sf001).collect()
    items, decoded = [], []
    for r in rows:
        reason, user, begin, its = decode(r["value"])
        decoded.append((r["topic"], r["value"], r["kafka_ts"], reason, its))
        if reason is None:
            for system, amount in its:
                items.append((user, begin, system, amount))
    it = pd.DataFrame(items, columns=["user", "begin", "system", "amount"])
    it["hour_key"] = it["begin"].map(_hour_key)
    it["day_key"] = it["hour_key"].str[:8]
    it["user_id"] = it["user"].map(_pad)
    it["sk"] = [NULL_SYSTEM if v is None else v for v in (s for _, _, s, _ in items)]
    return {"items": it, "decoded": decoded}


def test_hourly_active_users(spark, sf001, truth):
    it = truth["items"]
    want = {h: (g["user"].nunique(), int(g["amount"].sum())) for h, g in it.groupby("hour_key")}
    got = {r["hour_key"]: (r["users"], r["amount"]) for r in RP.hourly_active_users(spark, sf001).collect()}
    assert got == want
    est = {r["hour_key"]: r["users_est"] for r in RP.approx_distinct_users_by_hour(spark, sf001).collect()}
    assert set(est) == set(want)
    errs = [abs(est[h] - u) / u for h, (u, _) in want.items()]
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_distinct_users_by_system_day(spark, sf001, truth):
    it = truth["items"]
    want = {(s, d): g["user"].nunique() for (s, d), g in it.groupby(["sk", "day_key"])}
    got = {(NULL_SYSTEM if r["system"] is None else r["system"], r["day_key"]): r["users_est"] for r in
           RP.approx_distinct_users_by_system_day(spark, sf001).collect()}
    assert set(got) == set(want)
    errs = [abs(got[k] - v) / v for k, v in want.items()]
    bad = [(k, got[k], v) for k, v in want.items() if abs(got[k] - v) / v > 0.10]
    assert not bad, bad[:5]
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_percentiles_rank_bounds(spark, sf001, truth):
    it = truth["items"]
    for r in RP.approx_amount_percentiles_by_system(spark, sf001).collect():
        vals = sorted(it[it["sk"] == (NULL_SYSTEM if r["system"] is None else r["system"])]["amount"])
        n = len(vals)
        assert r["items"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_top_users_and_shares(spark, sf001, truth):
    it = truth["items"]
    day = it.groupby(["day_key", "user_id"])["amount"].sum().reset_index()
    want = {}
    for d, g in day.groupby("day_key"):
        g = g.sort_values(["amount", "user_id"], ascending=[False, True]).head(3)
        for rank, (_, row) in enumerate(g.iterrows(), 1):
            want[(d, rank)] = (row["user_id"], int(row["amount"]))
    got = {(r["day_key"], r["rank"]): (r["user_id"], r["amount"]) for r in RP.top_users_by_day(spark, sf001).collect()}
    assert got == want
    sys_h = it.groupby(["hour_key", "sk"])["amount"].sum()
    tot = it.groupby("hour_key")["amount"].sum()
    for r in RP.system_share_by_hour(spark, sf001).collect():
        a = int(sys_h[(r["hour_key"], r["system"] if r["system"] is not None else NULL_SYSTEM)])
        assert r["amount"] == a
        t = int(tot[r["hour_key"]])
        assert (r["share"] is None) if t == 0 else abs(r["share"] - a / t) < 1e-12


def test_weekly_user_totals(spark, sf001, truth):
    it = truth["items"].copy()
    d = pd.to_datetime(it["day_key"], format="%Y%m%d")
    sunday = d + pd.to_timedelta(6 - d.dt.weekday, unit="D")
    it["week"] = sunday.dt.year.astype(str) + "_" + ((sunday.dt.dayofyear - 1) // 7 + 1).map("{:02d}".format)
    want = {(u, w): (int(g["amount"].sum()), len(g)) for (u, w), g in it.groupby(["user_id", "week"])}
    got = {(r["user_id"], r["week"]): (r["amount"], r["items"]) for r in RP.weekly_user_totals(spark, sf001).collect()}
    assert got == want


def test_late_duplicates_rejections(spark, sf001, truth):
    dec = truth["decoded"]
    buckets = defaultdict(lambda: [0, 0, 0])
    for topic, value, ts, reason, its in dec:
        if reason is None:
            begin = decode(value)[2]
            delay = int(ts.timestamp() * 1000) - begin
            b = "ahead" if delay < 0 else "on_time" if delay < 3_600_000 else "hours" if delay < 86_400_000 else "days"
            buckets[b][0] += 1
            buckets[b][1] += len(its)
            buckets[b][2] += sum(a for _, a in its)
    got = {r["bucket"]: [r["records"], r["items"], r["amount"]] for r in RP.late_arrival_report(spark, sf001).collect()}
    assert got == dict(buckets)
    copies = Counter(v for _, v, _, _, _ in dec if v is not None)
    got = {r["value"]: (r["copies"], r["valid"]) for r in RP.duplicate_request_report(spark, sf001).collect()}
    assert got == {v: (c, decode(v)[0] is None) for v, c in copies.items() if c >= 2}
    per_topic = Counter(t for t, _, _, _, _ in dec)
    rej = Counter((t, r) for t, _, _, r, _ in dec if r is not None)
    got = {(r["topic"], r["reason"]): (r["records"], r["share"]) for r in RP.rejection_summary(spark, sf001).collect()}
    assert got.keys() == rej.keys()
    assert all(got[k][0] == n and abs(got[k][1] - n / per_topic[k[0]]) < 1e-12 for k, n in rej.items())


def test_unknown_keys(spark, sf001, truth):
    want = Counter()
    for _, value, _, _, _ in truth["decoded"]:
        if value is None:
            continue
        try:
            obj, _ = json.JSONDecoder().raw_decode(value.lstrip(" \t\r\n"))
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for k in set(obj) - REQUEST_KEYS:
            want[("request", k)] += 1
        data = obj.get("data")
        if isinstance(data, list):
            keys = set()
            for e in data:
                if isinstance(e, dict):
                    keys |= set(e) - ITEM_KEYS
            for k in keys:
                want[("item", k)] += 1
    got = {(r["level"], r["key"]): r["records"] for r in RP.unknown_key_report(spark, sf001).collect()}
    assert got == dict(want)


def _agg(truth):
    it = truth["items"]
    return it.groupby(["user_id", "hour_key", "sk"])["amount"].sum().reset_index()


def test_envelopes(spark, sf001, truth):
    agg = _agg(truth)
    want = {}
    for u, g in agg.groupby("user_id"):
        rows = sorted(((r.hour_key, r.sk != NULL_SYSTEM, r.sk.encode("utf-8") if r.sk != NULL_SYSTEM else b"",
                        None if r.sk == NULL_SYSTEM else r.sk, int(r.amount)) for r in g.itertuples()))
        items = [json.dumps({"hour_key": h, "system": s, "amount": a}, separators=(",", ":"), ensure_ascii=False)
                 for h, _, _, s, a in rows]
        want[u] = "{data:[" + ",".join(items) + "]}"
    got = {r["user_id"]: r["envelope"] for r in RP.hourly_json_envelopes(spark, sf001).collect()}
    assert got == want


def test_name_variants_and_day_collisions(spark, sf001, truth):
    import unicodedata
    it = truth["items"]
    named = it[it["sk"] != NULL_SYSTEM].copy()
    named["canonical"] = named["sk"].map(lambda s: unicodedata.normalize("NFC", s).strip().lower())
    want = {}
    for c, g in named.groupby("canonical"):
        if g["sk"].nunique() >= 2:
            want[c] = (g["sk"].nunique(), len(g), int(g["amount"].sum()))
    got = {r["canonical"]: (r["variants"], r["items"], r["amount"])
           for r in RP.system_name_variants(spark, sf001).collect()}
    assert got == want
    agg = _agg(truth)
    agg["day"] = agg["hour_key"].str[6:8]
    agg["day_key"] = agg["hour_key"].str[:8]
    want = {}
    for (u, d), g in agg.groupby(["user_id", "day"]):
        if g["day_key"].nunique() >= 2:
            want[(u, d)] = (g["day_key"].nunique(), int(g["amount"].sum()), g["day_key"].min(), g["day_key"].max())
    got = {(r["user_id"], r["day"]): (r["months"], r["amount"], r["first_day_key"], r["last_day_key"])
           for r in RP.day_collision_report(spark, sf001).collect()}
    assert got == want


def test_reconciliation(spark, sf001, truth):
    it = truth["items"]
    rows = {r["output"]: (r["rows"], r["amount_total"]) for r in RP.amount_reconciliation(spark, sf001).collect()}
    total = int(it["amount"].sum())
    assert len(rows) == 10 and {t for _, t in rows.values()} == {total}
    assert rows["explode_items"][0] == len(it)
    n = len(_agg(truth))
    for k in ("sum_by_user_hour_system", "user_hour_deltas", "user_day_deltas", "user_system_hour_deltas",
              "user_system_day_deltas", "user_system_hour_totals"):
        assert rows[k][0] == n


def test_late_rewrite_hours(spark, sf001):
    rows = T.messages(spark, sf001).collect()
    per = defaultdict(lambda: [0, 0, set(), 0, 0, None])
    for r in rows:
        reason, user, begin, its = decode(r["value"])
        if reason is not None:
            continue
        ts = r["kafka_ts"]
        ms = int(ts.timestamp() * 1000)
        h = _hour_key(begin)
        for _, amount in its:
            p = per[h]
            p[0] += 1
            p[1] += amount
            p[2].add(ms // 3_600_000)
            if ms - begin >= 3_600_000:
                p[3] += 1
                p[4] += amount
            p[5] = ts if p[5] is None or ts > p[5] else p[5]
    want = {h: (a, b, len(c), d, e, f) for h, (a, b, c, d, e, f) in per.items()}
    got = {r["hour_key"]: (r["items"], r["amount"], r["append_hours"], r["late_items"], r["late_amount"],
                           r["last_append"]) for r in RP.late_rewrite_hours(spark, sf001).collect()}
    assert got == want
