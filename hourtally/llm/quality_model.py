"""A text quality score from hashed word n-grams and logistic regression.

Words, pairs of words and word shapes are hashed into a fixed number of weights.
The weights are trained with follow-the-regularised-leader updates (FTRL-Proximal)
on a bounded sample of labelled documents; a score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hourtally.llm.tables import stored
from hourtally.llm.words import LOWER, mix, text_bytes, word_hashes

BITS = 18
# A word's shape: its letters, digits and other bytes as classes, punctuation kept.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123], _SHAPE[65:91], _SHAPE[48:58], _SHAPE[128:] = 97, 65, 48, 97


def features(text) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values, of unit length, for an Arrow string scalar."""
    data = text_bytes(text)
    words = word_hashes(LOWER[data])
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    pairs[words[:-1] == words[1:]] = np.uint64(1)  # "the same word again", whatever the word
    shapes = word_hashes(_SHAPE[data]) + np.uint64(2)
    counts = np.bincount((np.concatenate((words, pairs, shapes)) >> np.uint64(64 - BITS)).view(np.int64), minlength=1)
    at = np.flatnonzero(counts)
    values = np.sqrt(counts[at])
    return at, values / max(np.sqrt(values @ values), 1e-12)


class Ftrl:
    """FTRL-Proximal for logistic regression; the last weight is the bias."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        w = -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        return np.where(np.abs(z) <= self.l1, 0.0, w)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        at, values = np.append(at, 1 << BITS), np.append(values, 1.0)
        w = self.weights(at)
        g = (sigmoid(w @ values) - label) * values
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_labels: int) -> DataFrame:
    """(doc_id, text, label) for at most ``max_labels`` labelled documents, chosen by a hash of the id.

    ``labels`` has (doc_id, label). The chosen labels are few enough to broadcast,
    so the texts are filtered where they are read.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels))
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")


def train(docs: DataFrame, labels: DataFrame, max_labels: int = 12_000, epochs: int = 2) -> np.ndarray:
    """Weights from at most ``max_labels`` labelled documents (see :func:`labelled_sample`).

    The updates depend on each other, so one task walks the sample, in an order
    fixed by the ids, holding one batch of texts and the model. A lost executor
    repeats the walk with the same result. Without labels all weights are 0.
    """
    sample = labelled_sample(docs, labels, max_labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Ftrl()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                model.learn(*features(text), int(label))
        yield pa.RecordBatch.from_arrays([pa.array([model.weights(slice(None)).astype(np.float32).tobytes()])], names=["weights"])

    passes = sample.select("*", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch")).repartition(1)
    walk = passes.sortWithinPartitions("epoch", F.xxhash64("epoch", "doc_id"), "doc_id", "text").select("text", "label")
    row = walk.mapInArrow(run, "weights binary").first()
    return np.frombuffer(row[0], dtype=np.float32) if row else np.zeros((1 << BITS) + 1, dtype=np.float32)


def score(text: Column, weights: np.ndarray) -> Column:
    """Probability of label 1; a null or empty text gets the bias alone."""
    shared = SparkSession.active().sparkContext.broadcast(weights)

    def run(texts: pa.Array) -> pa.Array:
        w = shared.value
        scores = []
        for text in texts:
            at, values = features(text)
            scores.append(sigmoid(w[at] @ values + w[-1]))
        return pa.array(scores, pa.float64())

    return F.arrow_udf(run, DoubleType())(text)
