"""Finds groups of near-duplicate documents with MinHash.

A document is the set of its word shingles. Equal sets are folded into one node
first. Many universal hash functions give each node a signature of minima, and
bands of the signature put similar nodes into common buckets. There they are compared
with a hub, first by signature, then exactly on the full sets; see
:mod:`hourtally.llm.links`. Connected components over the confirmed links name the groups.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType

from hourtally.llm.links import shingle_set, similar_groups
from hourtally.llm.tables import row_type, stored
from hourtally.llm.words import mix

ROWS_PER_BAND = 4


def bands_for(percent: int, miss: float = 1e-5) -> int:
    """Bands needed to put a pair at the threshold into a common bucket, but for ``miss``."""
    alike = (percent / 100) ** ROWS_PER_BAND
    return 1 if alike == 1 else max(1, math.ceil(math.log(miss) / math.log(1 - alike)))


def least_agreement(percent: int, size: int, miss: float = 1e-6) -> int:
    """Equal minima that a pair at the threshold reaches, but for ``miss``."""
    p, tail = percent / 100, 0.0
    for k in range(size + 1):
        tail += math.comb(size, k) * p**k * (1 - p) ** (size - k)
        if tail > miss:
            return k
    return size


@lru_cache(maxsize=4)
def _hash_family(size: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    return (rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1),
            rng.integers(0, 2**63, size, dtype=np.uint64))


def minima(shingles: np.ndarray, size: int) -> np.ndarray:
    """The least value of each of ``size`` universal hash functions over the set."""
    a, b = _hash_family(size)
    least = np.full(size, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        values = shingles[at:at + 2048, None] * a
        values += b
        np.minimum(least, values.min(axis=0), out=least)
    return least


def _sketcher(words: int, bands: int):
    kind = row_type(n_shingles=LongType(), set_hash=BinaryType(), buckets=ArrayType(LongType()), signature=BinaryType())
    size = bands * ROWS_PER_BAND
    factors = np.random.default_rng(11).integers(0, 2**63, ROWS_PER_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    band_no = np.arange(bands, dtype=np.uint64)

    @F.arrow_udf(kind)
    def sketch(texts: pa.Array) -> pa.Array:
        n, sets, buckets, signatures = [], [], [], []
        for text in texts:
            shingles = shingle_set(text, words)
            n.append(len(shingles))
            if not len(shingles):
                sets.append(None), buckets.append(None), signatures.append(None)
                continue
            least = minima(shingles, size)
            sets.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            buckets.append(mix(least.reshape(bands, ROWS_PER_BAND) @ factors + band_no).view(np.int64))
            signatures.append((least >> np.uint64(32)).astype(np.uint32).tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(sets, pa.binary()), pa.array(buckets, pa.list_(pa.int64())),
             pa.array(signatures, pa.binary())], names=["n_shingles", "set_hash", "buckets", "signature"])

    return sketch


@F.arrow_udf(IntegerType())
def _agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """In how many places two signatures agree."""
    if not len(left):
        return pa.array([], pa.int32())
    a, b = (np.frombuffer(b"".join(x.to_pylist()), dtype=np.uint32).reshape(len(x), -1) for x in (left, right))
    return pa.array((a == b).sum(axis=1), pa.int32())


def _likely(pairs: DataFrame, nodes: DataFrame, keep: Column) -> DataFrame:
    """The pairs (node, hub) that pass ``keep``, which may use ``agreement``."""
    sides = [nodes.select(F.col("node").alias(k), F.col("signature").alias(f"{k}_signature")) for k in ("node", "hub")]
    return (pairs.join(sides[0], "node").join(sides[1], "hub")
                 .withColumn("agreement", _agreement("node_signature", "hub_signature")).where(keep).select("node", "hub"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set of
    ``words``-word shingles), ``component_id`` (the smallest doc_id that links
    reach) and ``kept`` (whether the document is that one).

    A text with fewer words is one shingle. Documents without words are linked
    with nothing. Rows that repeat a doc_id are parts of one document only if
    their texts are equal; give ids that are unique. Rows without a doc_id are
    linked with nothing and kept. An empty table gives no rows.
    """
    bands = bands_for(percent)
    sketch = _sketcher(words, bands)
    sketches = stored(docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"), "sketches")
    nodes = stored(sketches.where("doc_id IS NOT NULL AND set_hash IS NOT NULL").groupBy("set_hash")
                   .agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets"),
                        F.first("signature").alias("signature")), "shingle-sets")

    agree = F.col("agreement") >= least_agreement(percent, bands * ROWS_PER_BAND)

    def likely(pairs: DataFrame, first: bool) -> DataFrame:
        # Members of larger buckets are compared with the first hub even if they look unlike
        # it: their differences from that hub also serve to compare them with each other.
        return _likely(pairs, nodes, agree | (F.col("size") > 2) if first else agree)

    groups = similar_groups(nodes.select("node", F.explode("buckets").alias("bucket")), docs.select("doc_id", "text"), words, percent, likely)
    by_set = (nodes.select("set_hash", "node").join(groups, "node", "left")
                   .select("set_hash", F.coalesce("component", "node").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "set_hash").join(by_set, "set_hash", "left")
                    .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
                    .select("doc_id", "n_shingles", "component_id",
                            F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
