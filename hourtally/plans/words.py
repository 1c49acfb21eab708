"""Word-count queries over stored text topics (``text_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourtally.operators import words as W
from hourtally.session import apply_job_conf
from hourtally.sources.tables import balance_scan, read_table


def text_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return balance_scan(
        read_table(spark, data_dir, "text_messages").select("topic", "partition", "offset", "kafka_ts", "value"))


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.split_words(text_messages(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.word_count(text_messages(spark, data_dir))


def preview_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rows of the batch's counts, also printed on the console."""
    rows = W.preview_batch(word_count(spark, data_dir))
    rows.show(10, truncate=False)
    return rows


def word_count_2s_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.word_count_windows(text_messages(spark, data_dir), 2)


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.heavy_hitters(text_messages(spark, data_dir), 0.005)


# Reference SQL (DuckDB, tables registered as views) for the word queries.
_TOKENS_CTE = """
WITH t AS (
  SELECT topic, "partition", "offset", kafka_ts,
         CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_messages WHERE value IS NOT NULL),
w AS (SELECT topic, "partition", "offset", kafka_ts, i - 1 AS token_index, toks[i] AS word
      FROM t, LATERAL (SELECT unnest(generate_series(1, len(toks))) AS i))
"""

SPLIT_WORDS_SQL = _TOKENS_CTE + """
SELECT topic, "partition", "offset", CAST(token_index AS INTEGER) AS token_index, word FROM w
"""

WORD_COUNT_SQL = _TOKENS_CTE + """
SELECT word, count(*) AS n FROM w GROUP BY word
"""

WORD_COUNT_2S_WINDOWS_SQL = _TOKENS_CTE + """
SELECT make_timestamp(epoch_us(kafka_ts) - (epoch_us(kafka_ts) % 2000000)) AS window_start, word, count(*) AS n
FROM w GROUP BY ALL
"""

PREVIEW_BATCH_SQL = _TOKENS_CTE + """,
c AS (SELECT word, count(*) AS n FROM w GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word ASC LIMIT 10
"""
