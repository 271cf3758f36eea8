"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold (about tens of MB for short keys).
MAX_BROADCAST_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is measured small.

    ``small`` is counted first (it should be cheap to compute).  Within the
    bound it is broadcast, so ``big`` is not shuffled; beyond it the join is
    left to a shuffle join with adaptive skew handling.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
