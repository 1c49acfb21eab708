"""Joins documents whose shingle sets are very similar, by PartEnum signatures.

Two sets of at most r elements with a Jaccard similarity of t differ in at most
k = 2r(1 - t) / (1 + t) elements. The domain of elements is cut into n partitions with
2n > k, so two similar sets differ in at most one element of some partition. Each
partition is cut into four parts, and for each choice of three of them the elements
there make one signature: one choice leaves the different element out, so the sets
have that signature in common. Unlike a random search this misses no similar pair.

Sets are banded by size, as k depends on it. A set near the end of its band also gets the
signatures of the next one.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from hourtally.llm.links import shingle_set, similar_groups
from hourtally.llm.tables import row_type, stored
from hourtally.llm.words import mix

PARTS = 4


@lru_cache(maxsize=8)
def size_bands(percent: int) -> np.ndarray:
    """The least size of each band; a band spans a ratio of 1 / t**2 or a little less."""
    starts = [1]
    while starts[-1] < 2**40:
        starts.append(starts[-1] * 10_000 // percent**2 + 1)
    return np.array(starts, dtype=np.int64)


@lru_cache(maxsize=256)
def _cells(partitions: int) -> np.ndarray:
    """The hash values at which the parts of all partitions begin, but for the first."""
    n = partitions * PARTS
    return np.array([(i << 64) // n for i in range(1, n)], dtype=np.uint64)


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of a set of ascending 64-bit hashes.

    Two different sets whose similarity is ``percent`` or more have one in common. Sets so
    small that only equal ones are similar have none.
    """
    size, starts = len(elements), size_bands(percent)
    own = int(np.searchsorted(starts, size, side="right")) - 1
    bands = [own] if 100 * size < percent * int(starts[own + 1]) else [own, own + 1]
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(elements))))
    out = [np.zeros(0, dtype=np.uint64)]
    for band in bands:
        most = 2 * (int(starts[band + 1]) - 1) * (100 - percent) // (100 + percent)
        if most:
            partitions = most // 2 + 1
            at = np.concatenate(([0], np.searchsorted(elements, _cells(partitions)), [size]))
            parts = (sums[at[1:]] - sums[at[:-1]]).reshape(partitions, PARTS)
            without = (parts.sum(axis=1, keepdims=True) - parts).ravel()
            out.append(mix(without + mix(np.arange(len(without), dtype=np.uint64) + np.uint64((band + 1) << 40))))
    return np.concatenate(out)


def _sketcher(words: int, percent: int):
    @F.arrow_udf(row_type(n_shingles=LongType(), set_hash=BinaryType(), buckets=ArrayType(LongType())))
    def sketch(texts: pa.Array) -> pa.Array:
        n, sets, buckets = [], [], []
        for text in texts:
            shingles = shingle_set(text, words)
            n.append(len(shingles))
            sets.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            buckets.append(signatures(shingles, percent).view(np.int64) if len(shingles) else None)
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(sets, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                                          names=["n_shingles", "set_hash", "buckets"])

    return sketch


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have ``percent`` of their union in common, or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set of
    ``words``-word shingles) and ``component_id`` (the smallest doc_id that links reach,
    itself included). No link between different texts is lost, except for hash collisions.

    A text with fewer words is one shingle. Documents without words are linked with
    nothing. Equal sets are one node, so copies cost nothing. Rows that repeat a doc_id with
    different texts are not supported; give ids that are unique. Rows without a doc_id are linked
    with nothing and get a null component. An empty table gives no rows.
    """
    sketch = _sketcher(words, percent)
    sketches = stored(docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"), "sketches")
    nodes = stored(sketches.where("doc_id IS NOT NULL AND set_hash IS NOT NULL").groupBy("set_hash")
                   .agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")), "shingle-sets")
    spread = nodes.select("node", F.explode("buckets").alias("bucket"))
    groups = similar_groups(spread, docs.select("doc_id", "text"), words, percent)
    by_set = (nodes.select("set_hash", "node").join(groups, "node", "left")
                   .select("set_hash", F.coalesce("component", "node").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "set_hash").join(by_set, "set_hash", "left")
                    .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))
