"""Prepares documents for training in five steps, each written before the next one reads it.

Toxic documents go, then lines that repeat across documents, then near-duplicates
but for one of each group, then documents that contain benchmark items. What is
left is mixed to the target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.llm.decontaminate import RUN, find_items
from hourtally.llm.line_dedup import drop_repeated_lines
from hourtally.llm.mixing import mix_sources
from hourtally.llm.near_dup import near_duplicates
from hourtally.llm.queries import MIX_WEIGHTS, source_domain
from hourtally.llm.tables import stored
from hourtally.llm.toxicity import train_toxicity
from hourtally.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; rows without an id stay."""
    ids = stored(dropped.select(F.col("doc_id").alias("dropped_id")).distinct(), "dropped")
    return docs.join(ids, docs["doc_id"] == ids["dropped_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose probability of being toxic is under 0.7."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return train_toxicity(docs, labels).score(docs).where("score < 0.7").select("doc.*")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines from the texts; a document left without any text goes, unless it had none before."""
    cut = drop_repeated_lines(docs).where(F.expr("n_dropped = 0") | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("n_dropped") > 0, F.length("text").cast("bigint")).otherwise(F.col("doc.n_chars"))}
    return cut.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that contain no benchmark item; items of a word or two, which clean texts hold too, don't count."""
    return _without(docs, find_items(docs, read_table(spark, sf_dir, "benchmark"), shortest=RUN))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mixture: the columns of documents, with ``epoch`` numbering the copies of a document.

    The documents' own columns ``domain`` and ``epoch``, if any, give way to those of the mixture.
    """
    own = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() not in ("domain", "epoch")]
    return mix_sources(docs, source_domain(F.col("source")), MIX_WEIGHTS).select(*own, "domain", "epoch")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
