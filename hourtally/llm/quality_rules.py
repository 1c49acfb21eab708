"""Quality rules whose cutoffs keep the loss of good documents under a proven limit.

Every text is measured once: symbols, capitals, punctuation, repeated lines and
repeated words, each as a rate. For each stratum (language) one half of the good
labelled documents proposes nested levels of cutoffs, from the loosest to the
strictest. The other half tests them: a level is accepted while an exact binomial
bound shows that it rejects at most a given share of good documents. Levels are
tested in a fixed order up to the first failure, which needs no correction; the
error probability is divided by the number of strata.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType

from hourtally.llm.tables import row_type, stored
from hourtally.llm.words import IS_SPACE, SPACE_BYTES, shingle_hashes, text_bytes, word_hashes

SIGNALS = ("symbols", "capitals", "punctuation", "repeated_lines", "repeated_words")
# Quantiles of the good documents' signals that serve as cutoffs, loosest first.
LEVELS = (1.0, 0.999, 0.998, 0.995, 0.99, 0.98, 0.97, 0.95)

_KIND = np.zeros(256, dtype=np.uint8)  # bits: 1 symbol, 2 capital, 4 punctuation, 8 first byte of a character in a word
_KIND[list(b"#*$%&|<>")] |= 1
_KIND[65:91] |= 2
_KIND[list(b"!?.,;:'\"()[]{}-_/\\@^~`+=")] |= 4
_KIND[[i for i in range(256) if not IS_SPACE[i] and i & 0xC0 != 0x80]] |= 8


def _repeated_words(words: np.ndarray) -> int:
    """Words inside three-word windows that occur twice or more."""
    if len(words) < 4:
        return 0
    _, which, times = np.unique(shingle_hashes(words, 3), return_inverse=True, return_counts=True)
    often = np.zeros(len(words) + 2, dtype=bool)
    often[2:-2] = times[which] > 1
    return int((often[2:] | often[1:-1] | often[:-2]).sum())


def _repeated_lines(raw: bytes) -> tuple[int, int]:
    lines = [line for line in raw.split(b"\n") if line.strip(SPACE_BYTES)]
    return len(lines), len(lines) - len(set(lines))


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@F.arrow_udf(row_type(**dict.fromkeys(_COUNTS, LongType()), signals=ArrayType(DoubleType())))
def measure(texts: pa.Array) -> pa.Array:
    counts, signals = [], []
    for text in texts:
        data = text_bytes(text)
        kinds = np.bincount(_KIND[data], minlength=16)
        symbols, capitals, points, chars = (int(kinds[[i for i in range(16) if i & bit]].sum()) for bit in (1, 2, 4, 8))
        words = word_hashes(data)
        lines, dup_lines = _repeated_lines(data.tobytes())
        repeated = _repeated_words(words)
        counts.append((len(words), chars, symbols, dup_lines, repeated))
        signals.append([symbols / max(chars, 1), capitals / max(chars, 1), points / max(chars, 1),
                        dup_lines / max(lines, 1), repeated / max(len(words), 1)])
    columns = [pa.array([row[i] for row in counts], pa.int64()) for i in range(len(_COUNTS))]
    return pa.StructArray.from_arrays([*columns, pa.array(signals, pa.list_(pa.float64()))], names=[*_COUNTS, "signals"])


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of ``k`` or fewer hits in ``n`` draws of chance ``p``."""
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
            for i in range(min(k, n) + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in logs))


@dataclass(frozen=True)
class RiskLimit:
    """At most ``share`` of good documents rejected in every stratum, with probability 1 - ``error``."""

    share: float = 0.02
    error: float = 0.05


def strictest_level(rejected: list[int], n: int, limit: RiskLimit, strata: int) -> int:
    """How many levels pass the test, given the good documents out of ``n`` that each one rejects."""
    for level, k in enumerate(rejected):
        if n == 0 or binomial_tail(k, n, limit.share) > limit.error / strata:
            return level
    return len(rejected)


def apply_quality_rules(docs: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()) -> DataFrame:
    """Measure every document and judge it by base rules and by learned cutoffs.

    ``labels`` has (doc_id, quality); rows with quality 1 are good documents. The
    base rules fail documents under 50 words or with over half their words in
    repeated windows. Returns one row per input row: doc_id, the counts,
    ``base_failed`` and ``kept``.

    Null and empty texts count no words and fail. Null languages form a stratum.
    Every language has cutoffs of its own, kept as one table row each. A stratum
    with too few labels to prove the limit, and a call without labels, keep
    whatever passes the base rules.
    """
    measured = stored(docs.select("doc_id", F.coalesce(F.col("lang"), F.lit("")).alias("stratum"), measure("text").alias("m"))
                          .select("doc_id", "stratum", "m.*"), "measured")
    good = stored(labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
                        .join(measured.select("doc_id", "stratum", "signals"), "doc_id")
                        .select("stratum", "signals", (F.crc32(F.col("doc_id").cast("string")) % 2).alias("half")), "good")

    quantiles = [F.percentile_approx(F.col("signals")[i], list(LEVELS), 10_000).alias(s) for i, s in enumerate(SIGNALS)]
    proposed = stored(good.where("half = 0").groupBy("stratum").agg(*quantiles), "proposed-cutoffs")

    def exceeds(level: int):
        return F.greatest(*(F.col("signals")[i] > F.col(s)[level] for i, s in enumerate(SIGNALS)))

    rejected = F.array(*(F.sum(exceeds(i).cast("int")) for i in range(len(LEVELS))))
    tested = stored(good.where("half = 1").join(proposed, "stratum").groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"), rejected.alias("rejected")), "tested-cutoffs")
    strata = tested.count()

    def accepted_levels(rejected: pa.Array, n: pa.Array) -> pa.Array:
        return pa.array([strictest_level(k, of, limit, strata) for k, of in zip(rejected.to_pylist(), n.to_pylist())], pa.int32())

    level = F.arrow_udf(accepted_levels, IntegerType())("rejected", "n")
    cutoffs = stored(tested.select("stratum", level.alias("level")).where("level > 0").join(proposed, "stratum")
                           .select("stratum", F.array(*(F.col(s)[F.col("level") - 1] for s in SIGNALS)).alias("cutoffs")), "cutoffs")

    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    over = F.coalesce(F.exists(F.zip_with("signals", "cutoffs", lambda x, cut: x > cut), lambda x: x), F.lit(False))
    return (measured.join(cutoffs, "stratum", "left")
                    .select("doc_id", *_COUNTS, base.alias("base_failed"), (~base & ~over).alias("kept")))
