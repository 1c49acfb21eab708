"""A toxicity score from boosted trees over a few dense features of a text.

A lexicon of word beginnings that mark toxic documents is learned from labelled
texts, which also covers inflected and compound words. Features are the lexicon's
densities, how often its words stand near a second-person pronoun, and rates of
capitals, punctuation and obfuscated words. Gradient-boosted trees score them and
an isotonic regression on held-back labels turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from hourtally.llm.quality_model import labelled_sample
from hourtally.llm.tables import stored
from hourtally.llm.words import LOWER, blocks, distinct, text_bytes, word_spans

PREFIXES = range(3, 9)  # bytes of a word's beginning; eight fit one integer
LEXICON_SIZE = 1000
# Second-person pronouns in English, German, French and Spanish.
YOU = ("you", "your", "yours", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "te", "toi", "ton", "vous", "votre",
       "tú", "ti", "tus", "usted", "ustedes", "vos")

# White space and ASCII punctuation end a word; marks often used to mask letters do not.
_GAPS = np.zeros(256, dtype=bool)
_GAPS[[i for i in range(128) if not chr(i).isalnum() and chr(i) not in "*@$"]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[i for i in range(256) if i >= 128 or chr(i).isalpha()]] = True
_MASKS = np.zeros(256, dtype=bool)
_MASKS[list(b"*@$0123456789")] = True


def word_codes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words, and an integer of the first eight bytes of each."""
    starts, ends = word_spans(data, _GAPS)
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    eight = np.ndarray(len(data), dtype="<u8", buffer=padded.data, strides=(1,))[starts]
    return starts, ends, _cut(eight, np.minimum(ends - starts, 8))


def _cut(codes: np.ndarray, size) -> np.ndarray:
    drop = (np.uint64(8) * (np.uint64(8) - np.asarray(size, dtype=np.uint64)))
    return codes & (np.uint64(2**64 - 1) >> drop)


_YOU = np.array(sorted(int.from_bytes(w.encode()[:8], "little") for w in YOU), dtype=np.uint64)


@dataclass(frozen=True)
class Lexicon:
    codes: np.ndarray  # ascending
    weights: np.ndarray

    def rate(self, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The largest weight among the beginnings of each word, 0 for none."""
        out = np.zeros(len(words))
        if len(self.codes):
            for size in PREFIXES:
                some = np.flatnonzero(sizes >= size)
                cut = _cut(words[some], size)
                at = np.minimum(np.searchsorted(self.codes, cut), len(self.codes) - 1)
                out[some] = np.maximum(out[some], np.where(self.codes[at] == cut, self.weights[at], 0.0))
        return out


def learn_lexicon(sample: DataFrame, least: int = 5, lift: float = 1.0) -> Lexicon:
    """Beginnings of words that are commoner in documents of label 1 than in others.

    Each task counts the beginnings in its own documents before the counts are
    summed. Kept are those in ``least`` toxic documents or more whose log odds
    reach ``lift``, at most ``LEXICON_SIZE``, by log odds times the root of the
    number of toxic documents.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                found = []
                for text, own in zip(batch.column(0), batch.column(1).to_pylist()):
                    if own == label:
                        starts, ends, words = word_codes(LOWER[text_bytes(text)])
                        found.append(distinct(np.concatenate([_cut(words[ends - starts >= n], n) for n in PREFIXES])))
                codes, docs = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes.view(np.int64)), pa.array(docs * label), pa.array(docs * (1 - label))], names=["code", "toxic", "clean"])

    totals = sample.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    if not totals.toxic or not totals.clean:
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0))
    odds = F.log((F.col("toxic") + 0.5) / (totals.toxic + 1)) - F.log((F.col("clean") + 0.5) / (totals.clean + 1))
    rows = (sample.select("text", "label").mapInArrow(run, "code bigint, toxic bigint, clean bigint")
                  .groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                  .where(F.col("toxic") >= least).withColumn("odds", odds).where(F.col("odds") >= lift)
                  .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "code").limit(LEXICON_SIZE).collect())
    found = sorted((r.code % 2**64, r.odds) for r in rows)
    return Lexicon(np.array([c for c, _ in found], dtype=np.uint64), np.array([w for _, w in found]))


def describe(text, lexicon: Lexicon) -> list[float]:
    """The features of an Arrow string scalar, gathered block by block."""
    total = np.zeros(10)
    peak = 0.0
    for data in blocks(text_bytes(text)):
        starts, ends, words = word_codes(LOWER[data])
        if not len(words):
            continue
        weights = lexicon.rate(words, ends - starts)
        hit = weights > 0
        you = np.isin(words, _YOU).astype(np.int64)
        around = np.convolve(you, np.ones(9, dtype=np.int64), "same")[:len(you)] if len(you) >= 9 else np.full(len(you), you.sum())
        letter, mask = _LETTER[data], _MASKS[data]
        masked = int((letter[:-2] & mask[1:-1] & letter[2:]).sum()) if len(data) > 2 else 0
        capital = (data >= 65) & (data <= 90)
        total += (len(words), weights.sum(), hit.sum(), (weights > 3).sum(), (hit & (around > 0)).sum(), letter.sum(), capital.sum(),
                  (data == 33).sum(), (_GAPS[data] & (data > 32)).sum(), masked)
        peak = max(peak, float(weights.max()))
    words, weight, hits, strong, near, letters, capitals, shouts, points, masked = total
    words, letters = max(words, 1), max(letters, 1)
    return [weight / words, hits / words, strong / words, near / words, np.log1p(strong), np.log1p(hits), peak, capitals / letters,
            shouts / words, points / letters, masked / words, np.log1p(total[0])]


def describe_column(text: Column, lexicon: Lexicon) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(lexicon)

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([describe(text, shared.value) for text in texts], pa.list_(pa.float64()))

    return F.arrow_udf(run, ArrayType(DoubleType()))(text)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` as struct column ``doc`` beside ``score``, the probability of a toxic text.

        Null and empty texts are scored as texts without words. A model trained
        without labels of both kinds scores everything 0.
        """
        rows = docs.select(F.struct("*").alias("doc"), describe_column(F.col("text"), self.lexicon).alias("described"))
        if not self.trees:
            return rows.select("doc", F.lit(0.0).alias("score"))
        scored = self.trees.transform(rows.withColumn("features", array_to_vector("described")))
        if not self.calibration:
            return scored.select("doc", _raw(scored).alias("score"))
        return (self.calibration.transform(scored.select("doc", _raw(scored)))
                    .select("doc", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score")))


def _raw(scored: DataFrame) -> Column:
    return vector_to_array(scored["probability"])[1].alias("raw")


def train_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 12_000, trees: int = 30, depth: int = 4) -> ToxicityModel:
    """Fit lexicon, trees and calibration on at most ``max_labels`` labelled documents.

    ``labels`` has (doc_id, label). A quarter of the sample is held back for the
    calibration, so that it sees scores of texts that the trees and the lexicon
    have not learned from. With so few labels that none is held back, scores stay uncalibrated.
    """
    sample = labelled_sample(docs, labels, max_labels)
    held_back = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    lexicon = learn_lexicon(sample.where(~held_back))
    if not len(lexicon.codes):
        return ToxicityModel(lexicon, None, None)
    rows = stored(sample.select(held_back.alias("held_back"), F.col("label").cast("double").alias("label"),
                                describe_column(F.col("text"), lexicon).alias("described")), "described").withColumn(
        "features", array_to_vector("described"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, minInstancesPerNode=10, seed=5).fit(rows.where("NOT held_back"))
    scored = model.transform(rows.where("held_back"))
    if scored.isEmpty():
        return ToxicityModel(lexicon, model, None)
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(scored.select("label", _raw(scored)))
    return ToxicityModel(lexicon, model, calibration)
