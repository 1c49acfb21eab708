"""Plain-Python versions of the decoding and framing rules, row by row, for tests."""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

REQUEST_KEYS = {"userId", "day", "begintime", "endtime", "data"}
ITEM_KEYS = {"system", "transactionsum", "transationSum"}
MIN_MS = -62_135_596_800_000 - 28_800_000
MAX_MS = 253_402_300_800_000 - 28_800_000 - 1
_NUMERIC = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
_ABSENT = object()


class Bad(Exception):
    pass


def _long(v, default):
    if v is _ABSENT or v is None:
        return default
    if isinstance(v, bool):
        raise Bad
    if isinstance(v, (int, Decimal)):
        n = int(v)
    elif isinstance(v, str):
        s = v.strip()
        if s == "":
            return default
        if not _NUMERIC.match(s):
            raise Bad
        try:
            n = int(Decimal(s))
        except (InvalidOperation, ValueError):
            raise Bad
    else:
        raise Bad
    if not -(2 ** 63) <= n < 2 ** 63:
        raise Bad
    return n


def _string(v):
    if v is _ABSENT or v is None:
        return None
    if isinstance(v, bool):
        raise Bad
    if isinstance(v, str):
        return v
    if isinstance(v, (int, Decimal)):
        return str(v)
    raise Bad


def decode(value):
    """(reason, user, begintime, items) for one message text."""
    if value is None:
        return "malformed", None, None, None
    try:
        obj, _ = json.JSONDecoder(parse_float=Decimal, parse_constant=lambda c: (_ for _ in ()).throw(ValueError)
                                  ).raw_decode(value.lstrip(" \t\r\n"))
    except (ValueError, RecursionError):
        return "malformed", None, None, None
    if not isinstance(obj, dict):
        return "malformed", None, None, None
    data = obj.get("data", _ABSENT)
    if set(obj) - REQUEST_KEYS:
        return "unknown_field", None, None, None
    if isinstance(data, list) and any(isinstance(e, dict) and set(e) - ITEM_KEYS for e in data):
        return "unknown_field", None, None, None
    try:
        user = _long(obj.get("userId", _ABSENT), 0)
        _string(obj.get("day", _ABSENT))
        begin = _long(obj.get("begintime", _ABSENT), None)
        _long(obj.get("endtime", _ABSENT), None)
        if data is not _ABSENT and data is not None and not isinstance(data, list):
            raise Bad
        items = []
        for e in (data if isinstance(data, list) else []):
            if e is None:
                items.append(None)
                continue
            if not isinstance(e, dict):
                raise Bad
            amount_v = e["transactionsum"] if "transactionsum" in e else e.get("transationSum", _ABSENT)
            items.append((_string(e.get("system", _ABSENT)), _long(amount_v, 0)))
    except Bad:
        return "bad_type", None, None, None
    if user == 0:
        return "no_user", None, None, None
    if not items:
        return "no_items", None, None, None
    if begin is None or not MIN_MS <= begin <= MAX_MS:
        return "bad_time", None, None, None
    if any(i is None for i in items):
        return "null_item", None, None, None
    return None, user, begin, items


def split_tokens(value):
    if value is None:
        return []
    t = value.rstrip(" ")
    if t == "" and value != "":
        return []
    return t.split(" ")


def frame(content: bytes):
    """(byteoffset, line bytes, terminated, end) for each line of ``content``."""
    out, pos = [], 0
    while True:
        i = content.find(b"\n", pos)
        if i < 0:
            if pos < len(content):
                out.append((pos, content[pos:], False, len(content)))
            return out
        line = content[pos:i]
        if line.endswith(b"\r"):
            line = line[:-1]
        out.append((pos, line, True, i + 1))
        pos = i + 1


def watched_group(path, sources):
    """The group watching ``path``: its directory holds it directly and its regex matches the whole name."""
    directory, _, name = path.rpartition("/")
    for s in sources:
        if s["directory"] == directory and re.fullmatch(s["file_regex"], name):
            return s
    return None


def tail(listings, sources, positions, idle_ms=120_000):
    """Replay a tailer listing by listing: delivered lines and final (position, path) per file id."""
    pos = {p["file_id"]: p["pos"] for p in positions}
    instants = sorted({r["listed_at"] for r in listings})
    first = instants[0]
    delivered, last = [], {}
    for at in instants:
        for r in sorted((r for r in listings if r["listed_at"] == at), key=lambda r: r["file_id"]):
            g = watched_group(r["path"], sources)
            if g is None:
                continue
            content = bytes(r["content"])
            fid = r["file_id"]
            if fid not in pos:
                start = len(content) if (at == first and g["skip_to_end"]) else 0
            else:
                start = 0 if pos[fid] > len(content) else pos[fid]
            idle = (at - r["modification_time"]).total_seconds() * 1000 > idle_ms
            end = start
            for off, line, term, stop in frame(content[start:]):
                if term or idle:
                    delivered.append((fid, at, start + off, line, r["path"], g["group_name"]))
                    end = start + stop
            pos[fid] = end
            last[fid] = (end, r["path"], at)
    return delivered, last
