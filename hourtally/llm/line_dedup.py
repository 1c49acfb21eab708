"""Removes lines that repeat across many documents.

Every text is cut at line feeds. A line's key is the line without outer white
space and with A-Z lower-cased. Keys are hashed, the distinct documents of each
hash are counted, and a key found in enough documents loses its lines in all of
them but the last. The remaining lines are joined again in their old order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from hourtally.llm.tables import row_type, stored
from hourtally.llm.words import SPACE_BYTES


def _key(line: bytes) -> bytes:
    return line.strip(SPACE_BYTES).lower()  # bytes.lower changes A-Z only


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars)


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row (doc_id, line_hash) per different long line of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes = [], []
            for i, text in enumerate(batch.column(1)):
                found = {xxhash.xxh3_128_digest(key) for key in map(_key, text.as_buffer().to_pybytes().split(b"\n"))
                         if _long_enough(key, min_chars)}
                rows.extend([i] * len(found))
                hashes.extend(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(hashes, pa.binary())],
                names=["doc_id", "line_hash"])

    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, line_hash binary")


@F.arrow_udf(row_type(text=StringType(), n_lines=LongType(), n_dropped=LongType()))
def _without_lines(texts: pa.Array, drops: pa.Array) -> pa.Array:
    kept, n_lines, n_dropped = [], [], []
    for text, drop in zip(texts, drops):
        raw = text.as_buffer().to_pybytes() if text.is_valid else b""
        if drop.is_valid:
            drop = set(drop.as_py())
            lines = raw.split(b"\n")
            left = [x for x in lines if xxhash.xxh3_128_digest(_key(x)) not in drop]
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(left))
            raw = b"\n".join(left)
        else:
            n_lines.append(raw.count(b"\n") + 1)
            n_dropped.append(0)
        kept.append(raw if text.is_valid else None)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
        names=["text", "n_lines", "n_dropped"])


# A filter on the results would otherwise be moved below them and cut every text a second time.
_without_lines = _without_lines.asNondeterministic()


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop lines of ``min_chars`` characters or more that ``min_docs`` documents or more hold.

    Only the largest ``doc_id`` holding such a line keeps it, in all its places.
    Returns one row per input row: ``doc`` (all input columns), ``text`` (the
    remaining lines), ``n_lines`` (before dropping) and ``n_dropped``.

    A null text stays null and counts as one empty line. Rows without a doc_id
    stay as they are and are not counted. Rows that repeat a doc_id are parts of
    one document. A document that loses all its lines keeps an empty text.

    The hashes are counted with partial sums on both sides of the distinct step,
    and only hashes and ids pass through those shuffles. The repeated lines are written
    before they are joined: Spark's skew join splits a line held by a large share of all
    documents only if no aggregate stands right below the join.
    """
    pairs = stored(line_hashes(docs, min_chars), "line-hashes")
    repeated = stored(pairs.groupBy("line_hash").agg(F.count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("keeper"))
                           .where(F.col("holders") >= min_docs).select("line_hash", "keeper"), "repeated-lines")
    drops = (pairs.join(repeated, "line_hash").where("doc_id <> keeper")
                  .groupBy(F.col("doc_id").alias("drop_id")).agg(F.collect_set("line_hash").alias("drops")))
    whole = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("own_id"))
    cut = (whole.join(drops, F.col("own_id") == F.col("drop_id"), "left")
                .select("doc", _without_lines("doc.text", "drops").alias("cut")))
    return cut.select("doc", "cut.text", "cut.n_lines", "cut.n_dropped")
