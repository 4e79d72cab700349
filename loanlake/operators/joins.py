"""Join helpers that broadcast a side only behind a check of its size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast on purpose.
BROADCAST_MAX_ROWS = 100_000


def join_small(big: DataFrame, small: DataFrame, on: str | Sequence[str] | Column,
               how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is proven small.

    The row count of ``small`` is checked first; beyond ``max_rows`` the join is
    left to the planner (sort-merge join, with adaptive skew splitting).
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
