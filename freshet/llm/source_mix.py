"""Mixing sources to target weights by exact word budgets, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.sources.staging import stage

# A source's hash range is cut into 2**RANGE_BITS equal parts; only the part that holds the cut is sorted.
RANGE_BITS = 12
# Mix plans up to this many sources are sent to every task.
BROADCAST_SOURCES = 10_000


def count_words(text: Column) -> Column:
    """Runs of characters other than blanks, tabs and line breaks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def random_key(*columns: Column, seed: int = 0) -> Column:
    """A fixed random place in the source's order."""
    return F.xxhash64(F.lit(seed), *columns)


def mix_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """``target`` words for each row of (``source``, ``source_size``).

    Sources in code-point order (NULL last) weigh ``weights`` in turn and
    share ``share`` times all words.  No target exceeds ``most`` times its
    source; what is cut there goes to the others by weight.  So each target is
    the lesser of its cap and weight x level, where the level makes the targets
    add up.  The sources that reach their cap first give the level.

    The windows here run over one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_need = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (sizes
            .withColumn("weight", F.element_at(cycle, (place - 1) % len(weights) + 1))
            .withColumn("cap", F.col("source_size") * F.lit(float(most)))
            .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .withColumn("target", F.coalesce(F.least("cap", F.col("weight") * F.col("level")), F.col("cap")))
            .select("source", "source_size", "target"))


def plan_mix(sized: DataFrame, **shares) -> DataFrame:
    """One row per source: how many whole ``epochs`` the mix takes and where the next one is cut.

    ``sized`` has ``source``, ``size`` and ``key``.  In the order of the keys,
    documents before ``cut_key`` are taken once more; those at it share the
    last ``cut_words`` of the budget (they hold ``cut_size`` words together).

    The prefix sums are taken in two levels.  First over equal parts of the
    hash range, of which each source has at most 2**RANGE_BITS whatever its
    size.  Then over the documents of the one part where the budget runs out.
    """
    parts = sized.groupBy("source", F.shiftright("key", 64 - RANGE_BITS).alias("part")).agg(F.sum("size").alias("words"))
    parts = stage(parts, "mix-parts")
    targets = mix_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), **shares)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    targets = stage(targets.withColumn("epochs", epochs).withColumn(
        "rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")), "mix-targets")
    t = targets.select(F.col("source").alias("of"), "rest")

    def crossing(rows: DataFrame, by: str) -> DataFrame:
        running = Window.partitionBy("source").orderBy(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return (rows.withColumn("until", F.sum("words").over(running))
                .withColumn("before", F.col("until") - F.col("words"))
                .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("until"))))

    cut_part = crossing(parts.join(t, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "part").select(
        F.col("source").alias("of"), F.col("part").alias("cut_part"), (F.col("rest") - F.col("before")).alias("rest"))
    at_cut = (sized.join(bounded(cut_part), F.col("source").eqNullSafe(F.col("of"))
                         & (F.shiftright("key", 64 - RANGE_BITS) == F.col("cut_part")))
              .groupBy("source", "key", "rest").agg(F.sum("size").alias("words")))
    cuts = crossing(at_cut, "key").select(F.col("source").alias("of"), F.col("key").alias("cut_key"),
                                          (F.col("rest") - F.col("before")).alias("cut_words"),
                                          F.col("words").alias("cut_size"))
    return stage(targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest"), "mix-plan")


def bounded(plan: DataFrame) -> DataFrame:
    """``plan``, marked to be broadcast if it has few sources; else Spark joins it by source."""
    return F.broadcast(plan) if plan.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES else plan


def taken_words(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with its source's plan and ``taken``: the words that the mix takes of each row, repeats counted.

    A source's words add up to its target but for the rounding at the cut.  No
    row gives more than ``most`` times its size.  Rows with one key (repeated
    documents) are treated alike.
    """
    p = plan.withColumnRenamed("source", "of")
    last = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.floor(F.col("size") * F.col("cut_words") / F.col("cut_size")))
            .otherwise(F.lit(0)))
    return (sized.join(bounded(p), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
            .withColumn("taken", (F.col("epochs") * F.col("size") + last).cast("long")))


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source", row_id: str = "doc_id", seed: int = 0,
                  **shares) -> DataFrame:
    """The mixed corpus: ``docs`` with each row as often as the mix takes it, whole documents only.

    The document at a source's cut stays if at least half of it fits.  Empty and
    NULL texts hold no words; they follow the place of their key.  An empty
    table stays empty.
    """
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.col(f"`{source}`").alias("source"), count_words(F.col(f"`{text}`")).alias("size"),
                        random_key(F.col(f"`{row_id}`"), F.col(f"`{text}`"), seed=seed).alias("key"))
    plan = plan_mix(stage(keyed.select("source", "size", "key"), "mix-sizes"), **shares)
    again = (F.col("key") < F.col("cut_key")) | ((F.col("key") == F.col("cut_key"))
                                                 & (F.col("cut_words") * 2 >= F.col("cut_size")))
    times = F.col("epochs").cast("int") + F.coalesce(again, F.lit(False)).cast("int")
    return (taken_words(keyed, plan).withColumn("times", times).where("times > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*"))
