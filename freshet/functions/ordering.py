"""Top-row-per-key selection that stays safe under heavy key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_top(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Written as ``groupBy().agg(max_by(row, struct(order)))`` rather than a
    ``row_number`` window: the aggregate combines map-side, so a key holding
    a third of all rows is reduced in every task before the shuffle instead
    of being sorted in a single one.  NULL order fields rank lowest, so a
    descending order puts them last.  Exact copies are interchangeable.
    """
    cols = df.columns
    top = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.struct(*order)).alias("_top"))
    return top.select(*[F.col("_top").getField(c).alias(c) for c in cols])


def with_max(df: DataFrame, column: str, alias: str) -> DataFrame:
    """A one-row table holding the maximum of ``column``: a bounded broadcast side."""
    return df.agg(F.max(column).alias(alias))


def rows_of_latest(df: DataFrame, column: str = "run_id") -> DataFrame:
    """Rows whose ``column`` equals its overall maximum.

    The maximum is a one-row aggregate joined back by equality, so the plan
    is a broadcast hash join against a single row, never a global window.
    """
    latest = F.broadcast(with_max(df, column, column))
    return df.join(latest, column, "left_semi")


def rows_before_latest(df: DataFrame, column: str = "run_id") -> DataFrame:
    """Rows whose ``column`` is below its overall maximum (an anti join)."""
    latest = F.broadcast(with_max(df, column, column))
    return df.join(latest, column, "left_anti").where(F.col(column).isNotNull())


def with_position(df: DataFrame) -> DataFrame:
    """``df`` with each row's place in ``_pos``, for 'first row' rules; a place that it already has stays."""
    return df if "_pos" in df.columns else df.withColumn("_pos", F.monotonically_increasing_id())
