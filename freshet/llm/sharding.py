"""Reproducible shuffles: every row's shard and slot follow from its row number by arithmetic."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.arrow_text import mix
from freshet.sources.staging import stage

ROUNDS = 6


def permute(rows: np.ndarray, total: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """A pseudo-random permutation of 0 .. ``total`` - 1 (or its inverse), computed per value.

    A Feistel network permutes the smallest range of 4**k values that holds
    ``total``; a value that lands outside is sent through again until it is
    inside.  As under four values share a place, few walk for long.
    """
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(1_000_003))
    values = np.asarray(rows).astype(np.uint64)
    walking = np.arange(len(values))
    while len(walking):
        left, right = values[walking] >> shift, values[walking] & mask
        for key in keys[::-1] if inverse else keys:
            if inverse:
                left, right = right ^ (mix(left ^ key) & mask), left
            else:
                left, right = right, left ^ (mix(right ^ key) & mask)
        values[walking] = (left << shift) | right
        walking = walking[values[walking] >= np.uint64(total)]
    return values.astype(np.int64)


def row_at(shard: int, slot: int, n_shards: int, total: int, seed: int = 0) -> int:
    """The global row number that lies in ``slot`` of ``shard``: random access without an index."""
    return int(permute(np.array([slot * n_shards + shard]), total, seed, inverse=True)[0])


def assign_shards(df: DataFrame, n_shards: int, order: list[Column], seed: int = 0) -> DataFrame:
    """``df`` with ``row_number``, ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard).

    Rows are numbered from 0 in the given ``order`` (NULLs first), so the
    shuffle depends on the rows and the seed alone, not on files or tasks.
    Shard sizes differ by one row at most.  Rows that tie in ``order`` get
    different numbers in any order: give all columns that tell rows apart.  An
    empty table gives an empty result.  Columns of ``df`` with the new names are
    replaced.

    The rows are range-partitioned once and written with their place in the
    partition; one count per partition turns places into global numbers.
    """
    spark = df.sparkSession
    kept = df.drop("row_number", "shard", "slot")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = stage(kept.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
                   .withColumn("_place", F.monotonically_increasing_id()), "numbered-rows")
    # One row per partition comes to the driver, however large the table.
    counts = placed.groupBy(F.shiftright("_place", 33).alias("part")).count().collect()
    sizes = np.zeros(max((r.part for r in counts), default=-1) + 1, np.int64)
    for r in counts:
        sizes[r.part] = r["count"]
    before, total = np.cumsum(sizes) - sizes, int(sizes.sum())

    @F.pandas_udf("struct<row_number long, shard int, slot long>")
    def locate(place: pd.Series) -> pd.DataFrame:
        place = place.to_numpy()
        rows = before[place >> 33] + (place & ((1 << 33) - 1))
        to = permute(rows, total, seed)
        return pd.DataFrame({"row_number": rows, "shard": (to % n_shards).astype(np.int32), "slot": to // n_shards})

    return placed.withColumn("_at", locate("_place")).select(*kept.columns, "_at.*")
