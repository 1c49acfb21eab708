import json

import pytest

from brute_force import decode
from hourtally.operators import requests as R
from hourtally.operators.amounts import sum_by_user_hour_system
from hourtally.plans import transactions as T

SCHEMA = "topic string, partition int, offset bigint, value string"


def _msgs(spark, values):
    return spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)], SCHEMA)


def _reasons(spark, values):
    rows = R.parse_requests(_msgs(spark, values)).orderBy("offset").collect()
    return [r["reason"] for r in rows]


# Made-up request for the tests; the cases below break it on purpose, one rule at a time.
BASE = {"userId": 73, "day": "2026-02-20", "begintime": 1771545600000, "endtime": 1771549200000,
        "data": [{"system": "till", "transactionsum": 250}, {"system": "web", "transactionsum": -40}]}


def _with(**changes):
    d = json.loads(json.dumps(BASE))
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k, None)
        else:
            d[k] = v
    return json.dumps(d)


@pytest.mark.parametrize("value,reason", [
    ("", "malformed"), ('{"userId":1001,"data":[', "malformed"), ("{'userId':1001}", "malformed"),
    (None, "malformed"), ("null", "malformed"), ("[" + json.dumps(BASE) + "]", "malformed"),
    (_with(userId=1).replace('"userId": 1', '"userId": NaN'), "malformed"),
    (_with(userId=1).replace('"userId": 1', '"userId": -Infinity'), "malformed"),
    (_with(extra=1), "unknown_field"), (_with(userid=5), "unknown_field"),
    (_with(data=[{"system": "a", "transactionsum": 1, "note": "x"}]), "unknown_field"),
    (_with(userId=True), "bad_type"), (_with(data=[{"system": "a", "transactionsum": "x"}]), "bad_type"),
    (_with(day={"x": 1}), "bad_type"), (_with(data={"system": "a"}), "bad_type"),
    (_with(data=[5]), "bad_type"), (_with(data=[{"system": ["a"]}]), "bad_type"),
    (_with(userId=0), "no_user"), (_with(userId=None), "no_user"), (_with(userId=KeyError), "no_user"),
    (_with(userId=""), "no_user"),
    (_with(data=[]), "no_items"), (_with(data=None), "no_items"), (_with(data=KeyError), "no_items"),
    (_with(begintime=None), "bad_time"), (_with(begintime=KeyError), "bad_time"),
    (_with(begintime=253402300800000), "bad_time"),
    (_with(data=[None]), "null_item"), (_with(data=[{"system": "a", "transactionsum": 1}, None]), "null_item"),
    (_with(userId="1001"), None), (_with(userId=1001.9), None), (_with(endtime=KeyError), None),
    (json.dumps(BASE) + " trailing text", None), (_with(day="2020-01-01"), None),
])
def test_first_reason(spark, value, reason):
    assert _reasons(spark, [value]) == [reason]


def test_reason_order_first_wins(spark):
    # An unknown key and a bad type: the unknown key is reported.
    assert _reasons(spark, [_with(extra=1, userId=True)]) == ["unknown_field"]
    assert _reasons(spark, [_with(userId=0, data=[])]) == ["no_user"]


def test_coercions_and_aliases(spark):
    values = [
        _with(userId="1001"), _with(userId="1001.9999999999999999999"), _with(userId=1001.9), _with(userId=-1001.9),
        _with(data=[{"system": "a", "transationSum": 7}, {"system": "b"}, {"transactionsum": -3},
                    {"system": 12, "transactionsum": "4.9"}]),
        '{"userId":1,"userId":2,"begintime":1564156800000,"data":[{"system":"x","system":"y","transactionsum":5}]}',
    ]
    rows = R.parse_requests(_msgs(spark, values)).orderBy("offset").collect()
    assert [r["user_id"] for r in rows] == [1001, 1001, 1001, -1001, 73, 2]
    assert [tuple(i) for i in rows[4]["items"]] == [("a", 7), ("b", 0), (None, -3), ("12", 4)]
    assert [tuple(i) for i in rows[5]["items"]] == [("y", 5)]


def test_hour_key_boundaries(spark):
    values = [_with(begintime=b, data=[{"system": "s", "transactionsum": 1}])
              for b in (1564156799999, 1564160399999, 1564160400000)]
    agg = sum_by_user_hour_system(R.explode_items(R.valid_requests(R.decode_requests(_msgs(spark, values)))))
    assert sorted(r["hour_key"] for r in agg.collect()) == ["2019072623", "2019072700", "2019072701"]


def test_two_item_request(spark):
    agg = sum_by_user_hour_system(R.explode_items(R.valid_requests(R.decode_requests(
        _msgs(spark, [json.dumps(BASE)])))))
    assert sorted(tuple(r) for r in agg.collect()) == [
        ("0000000073", "2026022008", "till", 250), ("0000000073", "2026022008", "web", -40)]


def test_negative_user_padding_and_null_system(spark):
    v = _with(userId=-5, data=[{"transactionsum": 3}, {"system": "", "transactionsum": 4}])
    agg = sum_by_user_hour_system(R.explode_items(R.valid_requests(R.decode_requests(_msgs(spark, [v])))))
    assert sorted(agg.collect(), key=lambda r: str(r["system"])) == sorted(
        [("00000000-5", "2026022008", None, 3), ("00000000-5", "2026022008", "", 4)], key=lambda r: str(r[2]))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decoder_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    raw = {(r["topic"], r["partition"], r["offset"]): r["value"] for r in
           T.messages(spark, data_dir).select("topic", "partition", "offset", "value").collect()}
    got = T.parse_requests(spark, data_dir).collect()
    assert len(got) == sum(1 for _ in raw) or which == "odd"
    mismatches = []
    for r in got:
        reason, user, begin, items = decode(raw[(r["topic"], r["partition"], r["offset"])])
        mine = (r["reason"], r["user_id"], r["begintime"],
                [tuple(i) for i in r["items"]] if r["items"] is not None else None)
        if mine != (reason, user, begin, items):
            mismatches.append((raw[(r["topic"], r["partition"], r["offset"])], mine, (reason, user, begin, items)))
    assert not mismatches, mismatches[:5]


def test_valid_and_rejected_cover_all(spark, sf001):
    total = T.messages(spark, sf001).count()
    assert T.valid_requests(spark, sf001).count() + T.rejected_requests(spark, sf001).count() == total


def test_decoding_parses_once(spark, sf001):
    plan = T.valid_requests(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
