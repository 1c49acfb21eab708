"""The log tailer that feeds the amount tables, compared with a plain tailer and decoder."""

import datetime as dt
import time
from collections import defaultdict

import pytest

from brute_force import decode, tail
from hourtally.plans import log_amounts
from hourtally.session import new_run_dir


def _tables(spark, folder):
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("log_sources", "log_snapshots", "log_positions")]


def _rows(df):
    return {(r.listed_at, r.user_id, r.hour_key, r.system): r.amount for r in df.collect()}


def test_stops_and_restarts_change_nothing(spark, sf001, monkeypatch):
    sources, snapshots, positions = _tables(spark, sf001)
    delivered, final = tail(*([r.asDict() for r in df.collect()] for df in (snapshots, sources, positions)))
    want, bad = defaultdict(int), set()
    for _, at, offset, line, path, _ in delivered:
        try:
            reason, user, begin, items = decode(line.decode())
        except UnicodeDecodeError:
            reason = "malformed"
        if reason:
            bad.add((path, offset, reason))
            continue
        hour = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=begin, hours=8)).strftime("%Y%m%d%H")
        for system, amount in items:
            want[at, str(user).rjust(10, "0"), hour, system] += amount
    assert _rows(log_amounts.log_tail_to_amounts_job(spark, sf001)) == want

    # Stop after two listings, then fail in the middle of the third one, then go on.
    root = new_run_dir(spark, "tail-test")
    assert log_amounts.tail_to_amounts(sources, snapshots, positions, root, most=2) == 2
    write = log_amounts.write_batch_partition

    def failing(df, path, *batch):
        if path.endswith("positions"):
            raise RuntimeError("injected failure before positions are saved")
        write(df, path, *batch)

    monkeypatch.setattr(log_amounts, "write_batch_partition", failing)
    with pytest.raises(RuntimeError):
        log_amounts.tail_to_amounts(sources, snapshots, positions, root)
    monkeypatch.setattr(log_amounts, "write_batch_partition", write)
    assert log_amounts.tail_to_amounts(sources, snapshots, positions, root) == 6
    assert log_amounts.tail_to_amounts(sources, snapshots, positions, root) == 0
    assert _rows(log_amounts.read_log_amounts(spark, root)) == want
    assert {tuple(r) for r in spark.read.parquet(f"{root}/quarantine").select("path", "byteoffset", "reason").collect()} == bad
    records = spark.read.parquet(f"{root}/topic")
    assert records.count() == len(delivered) and records.where("size(headers) > 0").count() > 0
    saved = {r.file_id: r.pos for r in log_amounts.read_positions(spark, root, 7).collect()}
    assert {f: saved[f] for f in final} == {f: pos for f, (pos, _, _) in final.items()}
