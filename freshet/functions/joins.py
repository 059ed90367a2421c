"""Joins of a large table with a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are sent to every task.
BROADCAST_MAX_ROWS = 100_000


def join_lookup(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``.  A lookup of few rows is broadcast; for a larger one Spark splits skewed keys."""
    if small.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS:
        small = F.broadcast(small)
    return big.join(small, list(keys), how)
