"""Nearest neighbours by inner product, found on one-bit codes of randomly rotated vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshet.sources.staging import stage

# Rows that one task compares with each other.
CODE_BLOCK, QUERY_BLOCK = 16_384, 1_024
# Width of the error bound in standard deviations: about one estimate in 700 lies outside on either side.
BOUND = 3.0


def rotation(dims: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix; a multiple of 8 columns, so that codes fill whole bytes."""
    wide = -(-dims // 8) * 8
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((wide, wide)))
    return (q * np.sign(np.diag(r)))[:dims].astype(np.float32)


def matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Vectors of an Arrow list column as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float32).reshape(-1, dims)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors and two scalars each.

    ``scale`` turns the inner product of a code and a rotated query into an
    unbiased estimate of the true one; ``spread`` times the query's length is the
    standard deviation of its error.
    """
    norm = np.linalg.norm(vectors, axis=1)
    rotated = (vectors / norm[:, None]) @ turn
    width = turn.shape[1]
    fit = np.abs(rotated).sum(axis=1) / np.sqrt(width)  # inner product of the unit vector and its code
    spread = norm * np.sqrt(np.maximum(1 - fit**2, 0) / max(width - 1, 1)) / fit
    return np.packbits(rotated > 0, axis=1), norm / (fit * np.sqrt(width)), spread


def estimate(codes: np.ndarray, scale: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Estimated inner products: one row for each rotated query, one column for each code."""
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    return (queries @ signs.T) * scale


def usable_vectors(df: DataFrame, row_id: str, vector: str) -> tuple[DataFrame, int]:
    """``id`` and ``vector`` of all rows that can take part, and the vectors' length.

    Left out: missing ids, vectors that are NULL, zero, hold NULL or non-finite
    components, or have another length than most.  Of rows with one id the one
    with the smallest vector stays.
    """
    vectors = df.select(F.col(f"`{row_id}`").alias("id"), F.col(f"`{vector}`").cast("array<float>").alias("vector")).where(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    lengths = vectors.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = lengths.dims if lengths else 1
    return vectors.where(F.size("vector") == dims).groupBy("id").agg(F.min("vector").alias("vector")), dims


def build_index(df: DataFrame, row_id: str = "vec_id", vector: str = "embedding", seed: int = 0) -> tuple[DataFrame, int]:
    """Codes and scalars of every usable vector, written once, and the vectors' length."""
    vectors, dims = usable_vectors(df, row_id, vector)

    def run(batches):
        turn = rotation(dims, seed)
        for batch in batches:
            if batch.num_rows:
                codes, scale, spread = encode(matrix(batch.column(1), dims), turn)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(scale, pa.float32()),
                     pa.array(spread, pa.float32())], names=["id", "vector", "code", "scale", "spread"])

    kind = vectors.schema["id"].dataType.simpleString()
    schema = f"id {kind}, vector array<float>, code binary, scale float, spread float"
    return stage(vectors.mapInArrow(run, schema), "vector-codes"), dims


def search(index: DataFrame, dims: int, queries: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """The ``k`` nearest rows of ``index`` for each row of ``queries`` (``id``, ``vector``), itself left out.

    Columns: ``query_id``, ``rank`` from 1, ``id``, ``score``, the inner product
    of the original vectors in double precision.  Ties go to the smaller id.

    Blocks of queries meet blocks of codes.  In each pair of blocks the codes'
    estimates and error bounds tell which vectors can be among the nearest;
    only those are compared exactly.
    """
    code_blocks = -(-index.count() // CODE_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1

    def block(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    kind = index.schema["id"].dataType.simpleString()

    def compare(q: pa.Table, c: pa.Table) -> pa.Table:
        names = ["query_id", "id", "score"]
        types = [q.schema.field("id").type, c.schema.field("id").type, pa.float64()]
        if not q.num_rows or not c.num_rows:
            return pa.table([pa.array([], t) for t in types], names=names)
        query_ids, ids = np.asarray(q.column("id")), np.asarray(c.column("id"))
        asked, held = matrix(q.column("vector"), dims), matrix(c.column("vector"), dims)
        codes = np.frombuffer(b"".join(c.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
        scale, spread = np.asarray(c.column("scale")), np.asarray(c.column("spread"))
        turned, found = asked @ rotation(dims, seed), []
        for a in range(0, len(asked), 128):
            part = slice(a, a + 128)
            guess = estimate(codes, scale, turned[part])
            guess[query_ids[part, None] == ids] = -np.inf
            slack = BOUND * spread * np.linalg.norm(asked[part], axis=1)[:, None]
            for i, (row, room) in enumerate(zip(guess, slack, strict=True), a):
                found.append((i, *nearest(asked[i].astype(np.float64), held, ids, row, room, k)))
        counts = [len(at) for _, at, _ in found]
        at = np.concatenate([at for _, at, _ in found])
        return pa.table([q.column("id").take(pa.array(np.repeat([i for i, _, _ in found], counts), pa.int64())),
                         c.column("id").take(pa.array(at, pa.int64())), np.concatenate([s for _, _, s in found])], names=names)

    left = queries.select("id", "vector", block(query_blocks).alias("qb")).withColumn("cb", every(code_blocks))
    right = index.withColumn("cb", block(code_blocks)).withColumn("qb", every(query_blocks))
    near = left.groupBy("qb", "cb").cogroup(right.groupBy("qb", "cb")).applyInArrow(
        compare, f"query_id {kind}, id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def nearest(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, guess: np.ndarray, room: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of the ``k`` nearest ``vectors``.

    The best guesses are compared first.  The worst of their exact scores is a
    floor: whatever cannot reach it within its bound is left out.
    """
    def scores(at: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", vectors[at].astype(np.float64), query)

    open_ = np.flatnonzero(guess > -np.inf)
    if len(open_) > k:
        first = np.argpartition(-guess, k - 1)[:k]
        open_ = np.flatnonzero(guess + room >= scores(first).min())
    exact = scores(open_)
    if len(open_) > k:
        top = exact >= np.partition(exact, -k)[-k]
        open_, exact = open_[top], exact[top]
    order = np.lexsort((ids[open_], -exact))[:k]
    return open_[order], exact[order]
