"""hourtally: a PySpark engine for transaction-request streams.

It decodes JSON transaction requests from a topic or from log files, validates
and flattens them, sums amounts per user, system and China Standard Time hour,
and writes per-batch delta tables and running totals, in batch or with
Structured Streaming. It also counts words in text topics, tails log files with
saved byte positions, tracks consumer offsets, and ships table-level date,
text and JSON field jobs built from native Spark expressions.
"""

__all__ = ["session"]
