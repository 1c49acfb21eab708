"""The corpus queries: functions of ``(spark, data_dir)`` over the tables in ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.llm import quality_model
from hourtally.llm.decontaminate import find_items
from hourtally.llm.jaccard_join import join_similar
from hourtally.llm.line_dedup import drop_repeated_lines
from hourtally.llm.mixing import mix_sources
from hourtally.llm.near_dup import near_duplicates
from hourtally.llm.quality_rules import apply_quality_rules
from hourtally.llm.secrets import read_vocabulary, scan_secrets
from hourtally.llm.toxicity import train_toxicity
from hourtally.llm.whitening import fit_whitening
from hourtally.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in each document: counts per kind, spans, and a digest of the pattern spans.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    counts = [F.col("found.counts")[i].alias(name) for i, name in enumerate(("n_assign", "n_access", "n_hex", "n_random"))]
    return scan_secrets(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id", *counts[:3], F.sha2("found.base", 256).alias("base_sha256"), F.col("found.spans").alias("spans"), counts[3])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from four of five folds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    scored = docs.select("doc_id", quality_model.score(F.col("text"), quality_model.train(docs, labels)).alias("score"))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of each document: three-word shingles, 85% of them in common."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document after dropping long lines that five or more documents hold, as a digest of the kept text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, min_chars=40, min_docs=5).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from two of three folds of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(_fold(3) != 1).select("doc_id", F.col("toxic").alias("label"))
    return train_toxicity(docs, labels).score(docs).select("doc.doc_id", "score").select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain an item of the benchmark, exact or slightly edited."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_domain(source: Column, domains: int = 4) -> Column:
    """A domain for tables that name none: sources are dealt out by a checksum of their name."""
    return F.concat(F.lit("domain-"), F.coalesce(F.crc32(source.cast("binary")), F.lit(0)) % domains)


# Target weights of the training mixture: English has twice the weight of each other language.
MIX_WEIGHTS = {"lang": {"en": 2.0}}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that make up a mixture of the corpus's own size with the target weights, one row per copy."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, source_domain(F.col("source")), MIX_WEIGHTS).select(
        "doc.doc_id", "domain", "doc.lang", "doc.source", "n_tokens", "epoch")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding on the 16 leading components of the whitened space, one row per component.

    ``deviation`` is null where it exceeds 64 bits.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    model = fit_whitening(vectors, components=16)
    shares = F.array(*(F.lit(float(e / model.trace)) for e in model.eigenvalues)).cast("array<double>")
    return (model.apply(vectors).select(F.col("id").alias("vec_id"), F.expr("try_cast(deviation AS bigint)").alias("deviation"),
                                        F.posexplode("whitened").alias("at", "whitened"))
                 .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
                         F.get(shares, F.col("at")).alias("explained"), F.lit(model.identity_error).cast("double").alias("identity_error")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of each document by links between texts that share 90% of their three-word shingles."""
    return join_similar(read_table(spark, data_dir, "documents"), words=3, percent=90)
