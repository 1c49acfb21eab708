"""The tree of shared beginnings of conversations.

Every different sequence of first turns is a node. Conversations are sorted so that
those with a common beginning are neighbours, which makes every node a run of
neighbours whose common depth is at least its own. Within a block of sorted rows,
union-find joins neighbours in descending order of their common depth: each union of
two components creates a branching node, and the turns between two branching nodes are
filled in on the way up.

Nodes that reach across the edge of a block are only partly known there. Each block
keeps of them what its own rows add (members, leaves, tokens, and children that begin in
it), and these parts are added up by node. So nothing walks the tree from block to
block, and a beginning that a third of all conversations share is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hourtally.llm.tables import stored
from hourtally.session import checkpoint_root

KEY = 16  # bytes of a node's key
ROOT = bytes(KEY)
CHUNK = 4096  # ids joined to one text before they meet in the task that digests them


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: its nodes' keys, root left out, and the bytes of its turns' texts.

    A node's key is a hash of its parent's key and its last turn.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.unhex(F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 2 * KEY))
    hashed = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", turn.alias("key"), F.octet_length(text).cast("bigint").alias("size")).alias("t"))
    every = hashed.unionByName(conversations.select("conv_id").where("conv_id IS NOT NULL"), allowMissingColumns=True)
    whole = every.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select("conv_id", "t.key", "t.size")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, ends, sizes = [], [], []
            for keys, size in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                node, path = ROOT, []
                for key in keys:
                    node = xxhash.xxh3_128_digest(node + key)
                    path.append(node)
                paths.append(b"".join(path)), ends.append(node), sizes.append(np.array(size, dtype=np.int64).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.binary()) for x in (paths, ends, sizes))],
                                             names=["conv_id", "path", "end", "sizes"])

    return whole.mapInArrow(run, "conv_id bigint, path binary, end binary, sizes binary")


def _digests(paths: DataFrame) -> DataFrame:
    """Per node at which conversations end: the smallest of them, their number and the SHA-256 of their ids.

    The ids are sorted across the cluster and joined to long texts where they lie;
    only those texts meet in one task, which digests them as they stream past.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, ids, out = None, [], []

        def finish() -> None:
            if ids:
                out.append((end, ids[0], len(ids), ",".join(map(str, ids))))

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["end", "first", "n", "ids"])

        for batch in batches:
            for key, one in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key != end or len(ids) == CHUNK:
                    finish()
                    end, ids = key, []
                ids.append(one)
            if out:
                yield rows()
                out = []
        finish()
        if out:
            yield rows()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, sha, first, n = None, None, None, 0
        names = ["end", "conv_id", "copies", "ends_sha256"]
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["end"] != end:
                    if sha:
                        out.append((end, first, n, sha.hexdigest()))
                    end, sha, first, n = row["end"], hashlib.sha256(), row["first"], 0
                else:
                    sha.update(b",")
                sha.update(row["ids"].encode())
                n += row["n"]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (end, first, n, sha.hexdigest())], names=names)

    joined = (paths.select("end", "conv_id").repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id")
                   .mapInArrow(chunks, "end binary, first bigint, n bigint, ids string"))
    return joined.repartition("end").sortWithinPartitions("end", "first").mapInArrow(
        digest, "end binary, conv_id bigint, copies bigint, ends_sha256 string")


def common_depth(a: bytes, b: bytes) -> int:
    """How many turns two paths share from the start."""
    low, high = 0, min(len(a), len(b)) // KEY
    while low < high:  # equal keys mean equal beginnings, so halving finds the place
        mid = (low + high + 1) // 2
        if a[(mid - 1) * KEY:mid * KEY] == b[(mid - 1) * KEY:mid * KEY]:
            low = mid
        else:
            high = mid - 1
    return low


@F.arrow_udf(LongType())
def _depth_between(last: pa.Array, first: pa.Array) -> pa.Array:
    return pa.array([-1 if a is None or b is None else common_depth(a, b) for a, b in zip(last.to_pylist(), first.to_pylist())], pa.int64())


class Block:
    """The nodes of a block of sorted, different conversations.

    ``before`` and ``after`` are the depths that its first and last row share
    with the rows next to the block, -1 where there is none.
    """

    def __init__(self, rows: list[dict], before: int, after: int):
        self.rows, self.before, self.after = rows, before, after
        self.paths = [r["path"] for r in rows]
        self.sizes = [np.frombuffer(r["sizes"], dtype=np.int64) for r in rows]
        self.out: list[dict] = []
        self.parent = list(range(len(rows)))

    def _find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def _node(self, row: int, depth: int, low: int, high: int) -> dict:
        """An empty node for the run of rows from ``low`` to ``high``, both included."""
        path = self.paths[row]
        node = {"node": path[(depth - 1) * KEY:depth * KEY] if depth else ROOT, "depth": depth, "row": row, "low": low, "high": high,
                "conv_id": None, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "ends_sha256": None, "above": None}
        self.out.append(node)
        return node

    def _add(self, parent: dict, child: dict) -> None:
        """Finish ``child`` and add it to the node above it."""
        begins = self._close(child)
        child["above"] = parent
        parent["low"], parent["high"] = min(parent["low"], child["low"]), max(parent["high"], child["high"])
        if parent["conv_id"] is None or child["conv_id"] < parent["conv_id"]:
            parent["conv_id"] = child["conv_id"]
        parent["n_children"] += begins
        for name in ("n_convs", "n_leaves", "saved_tokens"):
            parent[name] += child[name]

    def _close(self, node: dict) -> int:
        """Settle whether a complete run begins here and goes on elsewhere; count its own saved tokens."""
        depth = node["depth"]
        begins = int(node["low"] > 0 or self.before < depth)
        node["open"] = not begins or (node["high"] == len(self.rows) - 1 and self.after >= depth)
        if depth:
            node["saved_tokens"] += (node["n_convs"] - begins) * int(self.sizes[node["row"]][depth - 1])
        return begins

    def _raise(self, node: dict, depth: int) -> dict:
        """Fill in the single-child nodes above ``node`` up to ``depth``."""
        while node["depth"] > depth:
            above = self._node(node["row"], node["depth"] - 1, node["low"], node["high"])
            self._add(above, node)
            node = above
        return node

    def nodes(self) -> list[dict]:
        shared = [common_depth(a, b) for a, b in zip(self.paths, self.paths[1:])]
        top = []
        for i, row in enumerate(self.rows):
            depth = len(row["path"]) // KEY
            node = self._node(i, depth, i, i)
            goes_on = shared[i] if i < len(shared) else self.after
            node.update(conv_id=row["conv_id"], n_convs=row["copies"], n_leaves=int(goes_on < depth), ends_sha256=row["ends_sha256"])
            top.append(node)
        for i in np.argsort(-np.array(shared, dtype=np.int64), kind="stable"):
            depth, left, right = shared[i], self._find(i), self._find(i + 1)
            a, b = top[left], self._raise(top[right], depth + 1)
            if a["depth"] > depth:
                a = self._raise(a, depth + 1)
                branch = self._node(a["row"], depth, a["low"], a["high"])
                self._add(branch, a)
                a = branch
            self._add(a, b)
            self.parent[right] = left
            top[left] = a
        self._close(self._raise(top[self._find(0)], 0))
        return self.out


_NODE = ("node binary, depth bigint, above binary, above_conv bigint, above_open boolean, block bigint, open boolean, conv_id bigint, "
         "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string")


def _forests(sequences: DataFrame, block_turns: int) -> DataFrame:
    """The nodes of each block of the sorted sequences; those that are ``open`` hold only the block's part."""
    checkpoint_root(sequences.sparkSession)
    # Kept as it is dealt out: both passes below must see the same partitions.
    placed = (sequences.repartitionByRange("path").sortWithinPartitions("path")
                       .withColumn("part", F.spark_partition_id().cast("bigint")).checkpoint())

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = part = None
        for batch in batches:
            if batch.num_rows:
                first = batch.column(0)[0].as_py() if first is None else first
                last, part = batch.column(0)[-1].as_py(), batch.column(1)[0].as_py()
        if first is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (part, first, last)], names=["part", "first", "last"])

    # One row per partition, whatever the number of conversations.
    order = Window.orderBy("part")
    rims = (placed.select("path", "part").mapInArrow(edges, "part bigint, first binary, last binary")
                  .select("part", _depth_between(F.lag("last").over(order), F.col("first")).alias("before"),
                          _depth_between(F.col("last"), F.lead("first").over(order)).alias("after")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns, before, rim, number = [], 0, None, None, 0

        def forest(after: int) -> pa.RecordBatch:
            found = Block(held, before, after).nodes()
            up = [n["above"] or {} for n in found]
            block = (held[0]["part"] << 32) + number
            columns = {"node": [n["node"] for n in found], "depth": [n["depth"] for n in found], "above": [u.get("node") for u in up],
                       "above_conv": [u.get("conv_id") for u in up], "above_open": [u.get("open", False) for u in up],
                       "block": [block] * len(found)}
            rest = ("open", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
            return pa.RecordBatch.from_pydict(columns | {name: [n[name] for n in found] for name in rest}, schema=kind)

        kind = pa.schema([("node", pa.binary()), ("depth", pa.int64()), ("above", pa.binary()), ("above_conv", pa.int64()), ("above_open", pa.bool_()),
                          ("block", pa.int64()), ("open", pa.bool_()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                          ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])
        for batch in batches:
            for row in batch.to_pylist():
                if rim is None:
                    rim, before = row["after"], row["before"]
                if turns >= block_turns:
                    after = common_depth(held[-1]["path"], row["path"])
                    yield forest(after)
                    held, turns, before, number = [], 0, after, number + 1
                held.append(row)
                turns += 1 + len(row["path"]) // KEY
        if held:
            yield forest(rim)

    # A broadcast leaves the sorted partitions in place.
    return placed.join(F.broadcast(rims), "part").mapInArrow(run, _NODE)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 100_000) -> DataFrame:
    """The nodes of the tree of common beginnings.

    ``turns`` has conv_id, turn, role and text. A conversation is its turns in the
    order of ``turn``, null first; equal numbers stand in one fixed order. A null role or
    text counts as an empty one, and repeated rows are turns of their own.
    ``conversations`` may list further conv_ids, so that those without turns
    count as well. Rows without a conv_id are left out; no rows give no nodes.

    Returns per node: conv_id (its smallest member), depth, parent_conv_id (null for
    the root), n_convs, n_children, n_leaves (childless nodes in its subtree),
    saved_tokens (UTF-8 bytes that its subtree's nodes spare by being stored once) and ends_sha256 (of the ids
    of the conversations that end here, ascending and joined by commas).

    A conversation is held in one task as 24 bytes per turn.
    """
    turns = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", "role", "text")
    paths = stored(_paths(turns, turns if conversations is None else conversations), "paths")
    sequences = stored(_digests(paths).join(paths.select("conv_id", "path", "sizes"), "conv_id"), "sequences")
    nodes = stored(_forests(sequences, block_turns), "forests")

    parts = nodes.where("open")
    whole = parts.groupBy("node").agg(
        F.first("depth").alias("depth"), F.first("above").alias("above"), F.lit(None).cast("bigint").alias("above_conv"), F.first("above_open").alias("above_open"),
        F.min("block").alias("block"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends_sha256").alias("ends_sha256"))
    whole = stored(whole, "open-nodes")
    every = nodes.where("NOT open").drop("open").unionByName(whole)
    # Children look their open parent up within their own block, so that a parent of very many is no hot key.
    tops = parts.select("block", "node").join(whole.select("node", F.col("conv_id").alias("top_conv")), "node").select(
        F.col("block").alias("top_block"), F.col("node").alias("top_node"), "top_conv")
    found = every.join(tops, (F.col("block") == F.col("top_block")) & F.when(F.col("above_open"), F.col("above")).eqNullSafe(F.col("top_node")), "left")
    return found.select("conv_id", "depth", F.coalesce("top_conv", "above_conv").alias("parent_conv_id"), "n_convs", "n_children",
                        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
