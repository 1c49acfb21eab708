"""Word counts over text topics.

Splitting follows the single-space rule: trailing U+0020 spaces are removed,
then the line is cut at every U+0020, so leading and inner empty tokens stay.
An empty line is one empty token; a line of only spaces, or a null line, has
none. Tabs, CR, other spaces, punctuation and case stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tokens(value: Column | str) -> Column:
    """The single-space tokens of a text column, as an array (null for a null line)."""
    v = F.col(value) if isinstance(value, str) else value
    trimmed = F.rtrim(v)
    return (F.when(v.isNull(), F.lit(None).cast("array<string>"))
             .when((trimmed == "") & (v != ""), F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, " ", -1)))


def split_words(lines: DataFrame, value_col: str = "value",
                keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """One row per token, with ``token_index`` from 0."""
    return lines.select(*keep, F.posexplode(tokens(value_col)).alias("token_index", "word")).select(
        *keep, F.col("token_index").cast("int").alias("token_index"), "word")


def word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Count tokens per exact word; the empty token is a word.

    Tokens are exploded and counted with a partial aggregate before the
    shuffle, so even very frequent words are combined on the map side.
    """
    return (lines.select(F.explode(tokens(value_col)).alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def preview_batch(counts: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` counts by count descending, then word by code point, ranked from 1.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n and a merge of
    ``n`` rows per partition; only those rows reach the final numbering.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(n)
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def window_start(ts: Column | str, seconds: int) -> Column:
    """An instant cut down to a multiple of ``seconds`` since the epoch."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def word_count_windows(lines: DataFrame, seconds: int = 2, ts_col: str = "kafka_ts",
                       value_col: str = "value") -> DataFrame:
    """Word counts per tumbling window of append time."""
    return (lines.select(window_start(ts_col, seconds).alias("window_start"),
                         F.explode(tokens(value_col)).alias("word"))
                 .groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n")))


def heavy_hitters(lines: DataFrame, share: float = 0.005, value_col: str = "value") -> DataFrame:
    """Words whose count exceeds ``share`` of all tokens, with their count.

    Counts are exact (partial aggregation, then one shuffle of distinct words),
    which is within any error bound; the token total is a scalar subquery.
    """
    counts = word_count(lines, value_col)
    total = counts.agg(F.sum("n"))
    return counts.where(F.col("n") > total.scalar() * F.lit(share)).select("word", F.col("n").alias("n_est"))
