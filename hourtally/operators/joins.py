"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup side may have and still be broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast of ``side`` only after checking its size.

    Counting stops at ``max_rows + 1`` rows, so the check is cheap however
    large the side is. A side over the bound is returned unhinted and Spark
    joins it by shuffle (sort-merge), with adaptive skew handling.
    """
    n = side.limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side
