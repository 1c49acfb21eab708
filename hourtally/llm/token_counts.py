"""Token totals per source and language that follow changes of a corpus.

Every batch brings only the documents that were added, changed or deleted. It
writes their new counts to a log and, from these and the counts that they replace,
signed differences to the totals. A batch owns its folders, so running it again
replaces what it wrote and counts nothing twice.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hourtally.llm.secrets import encoding

COUNTS = "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint, live boolean, batch_id bigint"
CHANGES = "source string, lang string, tokenizer string, docs bigint, tokens bigint, batch_id bigint"
GROUP = ("source", "lang", "tokenizer")


def token_count(text: Column, ranks: bytes) -> Column:
    """Tokens of a text under a byte-pair vocabulary; none for null."""
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    def run(texts: pa.Array) -> pa.Array:
        encoder = encoding(shared.value)
        return pa.array([len(encoder.encode_ordinary(t.as_py() or "")) for t in texts], pa.int64())

    return F.arrow_udf(run, LongType())(text)


def _read(spark: SparkSession, folder: str, batches: range, schema: str) -> DataFrame:
    if not len(batches):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{folder}/batch={i}" for i in batches))


def commit_changes(changes: DataFrame, folder: str, batch_id: int, tokenizer: str, ranks: bytes) -> None:
    """Apply one batch of changed documents to the totals in ``folder``.

    ``changes`` has doc_id, source, lang, text and ``deleted``. A document may be
    new, changed in any column, unchanged or gone; deleting an unknown one does
    nothing. Of several rows for one document a deletion holds, else the one with
    the most tokens. Rows without a doc_id are ignored; null names are groups of
    their own. ``tokenizer`` names the version of the vocabulary ``ranks``; each
    version has totals of its own. Batches are numbered from 0 without gaps, and
    the last one may be run again.
    """
    spark = changes.sparkSession
    rank = F.struct(F.col("deleted"), F.col("n_tokens"), F.col("source"), F.col("lang"))
    counted = (changes.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), "source", "lang", F.coalesce("deleted", F.lit(False)).alias("deleted"),
        token_count(F.when(F.coalesce("deleted", F.lit(False)), None).otherwise(F.col("text")), ranks).alias("n_tokens"))
        .groupBy("doc_id").agg(F.max(rank).alias("new"))
        .select("doc_id", "new.source", "new.lang", F.lit(tokenizer).alias("tokenizer"), "new.n_tokens",
                (~F.col("new.deleted")).alias("live"), F.lit(batch_id).cast("bigint").alias("batch_id")))
    counted.write.mode("overwrite").parquet(f"{folder}/counts/batch={batch_id}")

    new = _read(spark, f"{folder}/counts", range(batch_id, batch_id + 1), COUNTS)
    past = _read(spark, f"{folder}/counts", range(batch_id), COUNTS).where(F.col("tokenizer") == tokenizer)
    old = (past.join(new.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id")
               .agg(F.max_by(F.struct(*GROUP, "n_tokens", "live"), "batch_id").alias("old")).select("old.*"))
    signed = (new.select(*GROUP, "n_tokens", "live", F.lit(1).alias("sign"))
                 .union(old.select(*GROUP, "n_tokens", "live", F.lit(-1).alias("sign"))).where("live"))
    (signed.groupBy(*GROUP).agg(F.sum("sign").alias("docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens"))
           .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
           .write.mode("overwrite").parquet(f"{folder}/changes/batch={batch_id}"))


def token_totals(spark: SparkSession, folder: str, batches: int) -> DataFrame:
    """(source, lang, tokenizer, docs, tokens) after the first ``batches`` batches; groups without documents are left out."""
    return (_read(spark, f"{folder}/changes", range(batches), CHANGES).groupBy(*GROUP)
            .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs <> 0"))
