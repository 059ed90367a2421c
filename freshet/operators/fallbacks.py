"""Resolve rows through a chain of fallbacks: each resolver sees only what earlier ones left open.

A resolver is any function from a DataFrame of pending rows to a DataFrame
of ``(key, value, error)``: a cheap lookup first, then costlier ones (a
page parse, a remote call behind ``mapInPandas``).  Rows resolved in one
round never reach the next, so the expensive resolvers work on the
remainder only.  Every attempt is kept as a row, failures included, and
keys still open after the last round are recorded as ``unresolved``.

Each round's attempts are written to the working folder and read back
before the next round starts: the pending set of round *n* is then a scan
plus an anti join, not the lineage of every earlier round, and a lost
executor recomputes one round at most.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Resolver = Callable[[DataFrame], DataFrame]

ATTEMPT_COLUMNS = ["round", "resolver", "value", "status", "error"]


def resolve_with_fallbacks(rows: DataFrame, resolvers: Sequence[tuple[str, Resolver]], key: str,
                           stage_dir: str, max_rounds: int | None = None) -> DataFrame:
    """Attempts per key and round: ``(key, round, resolver, value, status, error)``.

    ``status`` is ``resolved`` for the round that gave a value, ``failed``
    for rounds that did not, and ``unresolved`` (round and resolver NULL)
    for keys no round resolved.  A resolver returning several rows for a
    key keeps its first non-NULL value (least value).  At most
    ``max_rounds`` resolvers run.

    A resolver that raises fails its round for every pending key, with the
    exception as the error, and the next one takes over.  Each resolver finds
    the error of the round before in the column ``previous_error``.
    """
    spark = rows.sparkSession
    chain = list(resolvers)[: max_rounds if max_rounds is not None else len(resolvers)]
    keys = rows.select(key).where(F.col(key).isNotNull()).distinct()
    pending = rows.join(keys, key, "left_semi").withColumn("previous_error", F.lit(None).cast("string"))
    written = []
    for number, (name, resolve) in enumerate(chain, start=1):
        path = f"{stage_dir.rstrip('/')}/round={number}"
        try:
            write_attempts(pending, resolve(pending).select(key, "value", "error"), key, number, name, path)
        except Exception as fault:  # whatever a caller's resolver raises, here or in a task
            failed = pending.select(key, F.lit(None).cast("string").alias("value"),
                                    F.lit(f"{type(fault).__name__}: {fault}").alias("error"))
            write_attempts(pending, failed, key, number, name, path)
        done = spark.read.parquet(path)
        written.append(done)
        failed = done.where(F.col("status") == "failed").select(key, F.col("error").alias("previous_error"))
        pending = pending.drop("previous_error").join(failed, key)
    open_keys = pending.select(key).distinct().select(
        key, F.lit(None).cast("int").alias("round"), F.lit(None).cast("string").alias("resolver"),
        F.lit(None).cast("string").alias("value"), F.lit("unresolved").alias("status"),
        F.lit("no resolver found a value").alias("error"))
    result = open_keys
    for done in written:
        result = result.unionByName(done.select(key, *ATTEMPT_COLUMNS))
    return result


def write_attempts(pending: DataFrame, out: DataFrame, key: str, number: int, name: str, path: str) -> None:
    """Write one round's attempts: a row per pending key from a resolver's ``out``."""
    per_key = out.groupBy(key).agg(F.min("value").alias("value"),
                                   F.min(F.when(F.col("value").isNull(), F.col("error"))).alias("error"))
    # Keys the resolver returned nothing for failed too.
    attempts = pending.select(key).distinct().join(per_key, key, "left").select(
        key, F.lit(number).alias("round"), F.lit(name).alias("resolver"), "value",
        F.when(F.col("value").isNotNull(), F.lit("resolved")).otherwise(F.lit("failed")).alias("status"),
        F.when(F.col("value").isNull(), F.coalesce("error", F.lit("no result"))).alias("error"))
    attempts.write.mode("overwrite").parquet(path)
