import hashlib
import random
from collections import defaultdict

from hourtally.llm.prefix_trie import prefix_trie


def plain_trie(conversations):
    """All nodes of {conv_id: [(role, text), ...]}, from sets of members per beginning."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    out = []
    for node, own in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = {m[:len(node) + 1] for m in below if len(m) > len(node)}
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[:-1] == m for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves), saved, digest))
    return sorted(out, key=str)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_matches_plain_trie_for_any_block_size(spark):
    """Made-up chats over few different turns, so that many begin alike, some are copies and some have no turns."""
    rng = random.Random(8)
    chats = {i: [(rng.choice("ua"), rng.choice(("hi", "héllo", "", "well"))) for _ in range(rng.choice((0, 1, 2, 3, 3, 6)))] for i in range(9, 130)}
    chats |= {1000 + i: chats[40] for i in range(30)} | {-5: chats[41]}
    rows = [(c, t, r, x) for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    expected = plain_trie(chats)
    for block_turns in (1, 7, 100_000):
        assert _rows(prefix_trie(turns, ids, block_turns)) == expected


def test_one_chat_and_long_digest_list(spark):
    """Made-up copies of one chat: their ids fill several of the texts that are digested one after another."""
    ids = spark.range(10_000)
    turns = ids.selectExpr("id AS conv_id", "0 AS turn", "'user' AS role", "'same' AS text")
    listed = hashlib.sha256(",".join(map(str, range(10_000))).encode()).hexdigest()
    none = hashlib.sha256(b"").hexdigest()
    assert _rows(prefix_trie(turns)) == sorted([(0, 0, None, 10_000, 1, 1, 4 * 9999, none), (0, 1, 0, 10_000, 0, 1, 4 * 9999, listed)], key=str)


def test_odd_rows(spark):
    """Null and repeated turn numbers, null roles and texts, rows without an id, clashing extra columns."""
    rows = [(1, None, None, None, 1), (1, 0, "u", "a", 2), (2, None, "", "", 3), (2, 5, "u", "a", 4), (3, 0, "u", "a", 5), (3, 0, "u", "a", 6),
            (None, 0, "u", "a", 7)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    empty, a = ("", ""), ("u", "a")
    assert _rows(prefix_trie(turns)) == plain_trie({1: [empty, a], 2: [empty, a], 3: [a, a]})
    assert prefix_trie(turns.limit(0)).count() == 0
