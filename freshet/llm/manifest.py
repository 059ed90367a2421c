"""Merkle manifests: one digest that vouches for every row of a dataset, with proofs for single rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.sources.staging import stage

# Nodes of a level that share a parent.
FANOUT = 16


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and its text; ``-`` for NULL.

    The byte counts keep rows apart whose values only differ in where one column ends.
    """
    def written(c: Column) -> Column:
        c = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))

    return F.sha2(F.concat(*[written(c) for c in columns]), 256)


def number_leaves(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their place ``at`` (gapless from 0) in their ``tree`` by ``order``, then ``digest``, and the
    tree's size ``n``.

    Rows are range-partitioned by tree and order, so a tree of any size spreads
    over many tasks.  Only one count per tree and partition is summed up.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stage(rows.repartitionByRange(tasks, "tree", *order).sortWithinPartitions("tree", *order, "digest")
                   .withColumn("place", F.monotonically_increasing_id()), "leaves")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    tree = Window.partitionBy("tree")
    parts = (placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
             .withColumn("before", F.sum("rows").over(tree.orderBy("part")) - F.col("rows"))
             .withColumn("n", F.sum("rows").over(tree)))
    parts = stage(parts.drop("rows"), "leaf-ranges")
    return placed.join(parts, ["tree", "part"]).withColumn(
        "at", F.col("place") - F.col("first") + F.col("before")).drop("place", "part", "first", "before")


def join_siblings(nodes: DataFrame) -> DataFrame:
    """The level above ``nodes`` (``tree``, ``at``, ``n``, ``digest``), with the ``members`` below each new node.

    The node in slot 0 of every run computes the places of its siblings by slot
    offset, finds them by an equijoin of the level with itself and emits the
    parent.  No row stands for more than one run.
    """
    last = F.least(F.lit(FANOUT - 1), F.col("n") - 1 - F.col("at"))
    heads = nodes.where(F.col("at") % FANOUT == 0).select(
        "tree", "n", F.col("at").alias("head"), F.col("digest").alias("own"),
        F.explode_outer(F.when(last > 0, F.sequence(F.lit(1), last.cast("int")))).alias("offset"))
    heads = heads.withColumn("at", F.col("head") + F.col("offset"))
    sibling = F.when(F.col("offset").isNotNull(), F.struct("offset", "digest"))
    runs = heads.join(nodes.select("tree", "at", "digest"), ["tree", "at"], "left").groupBy("tree", "head").agg(
        F.first("n").alias("n"), F.first("own").alias("own"), F.sort_array(F.collect_list(sibling)).alias("siblings"))
    members = F.concat(F.array("own"), F.col("siblings.digest"))
    return runs.select("tree", F.expr(f"head div {FANOUT}").alias("at"), F.expr(f"(n + {FANOUT - 1}) div {FANOUT}").alias("n"),
                       members.alias("members"), F.sha2(F.array_join(members, ""), 256).alias("digest"))


def grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels above ``leaves``, lowest first, and the ``root`` of each ``tree``."""
    columns = ["tree", "at", "n", "digest"]
    levels, nodes = [], leaves.select(*columns)
    roots = nodes.where("n = 1")
    size = leaves.agg(F.max("n")).first()[0] or 1
    while size > 1:
        level = stage(join_siblings(nodes.where("n > 1")), "manifest-level")
        levels.append(level)
        nodes, size = level.select(*columns), -(-size // FANOUT)
        roots = roots.unionByName(nodes.where("n = 1"))
    return levels, roots.select("tree", F.col("digest").alias("root"))


def add_proofs(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``leaves`` with ``proof``: the digests before and after their ancestor in every run from them upwards.

    ``above`` has the ``proof`` of every tree's root and further columns that
    its leaves inherit.  Proofs are handed down level by level, once per run.
    """
    inherited = [c for c in above.columns if c not in ("tree", "proof")]
    upper = None
    for nodes in [*levels[::-1], leaves]:
        below = nodes.where("n = 1").join(above, "tree")
        if upper is not None:
            slot = (F.col("at") % FANOUT).cast("int")
            step = F.struct(F.array_join(F.slice("siblings", F.lit(1), slot), "").alias("before"),
                            F.array_join(F.slice("siblings", slot + 2, F.lit(FANOUT)), "").alias("after"))
            runs = upper.select("tree", F.col("at").alias("run"), F.col("members").alias("siblings"),
                                F.col("proof").alias("rest"), *inherited)
            deeper = nodes.where("n > 1").withColumn("run", F.expr(f"at div {FANOUT}")).join(runs, ["tree", "run"])
            below = below.unionByName(deeper.withColumn("proof", F.concat(F.array(step), F.col("rest")))
                                      .select(*below.columns))
        upper = below
    return upper


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_text(proof: Column) -> Column:
    """The digests of a proof in one string, lowest level first, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


@dataclass
class Manifest:
    """The Merkle tree of a dataset: a tree for each group of rows, and one over the groups' roots.

    ``rows`` has the columns handed in and each row's proof (see ``add_proofs``)
    up to ``root``, which is NULL for an empty dataset; ``subroot`` is the root
    of its group.
    """

    rows: DataFrame
    root: str | None

    @staticmethod
    def build(rows: DataFrame, group: str, order: Sequence[str]) -> Manifest:
        """The manifest of ``rows``, whose column ``digest`` holds their digests.

        Groups follow each other in UTF-8 byte order, rows in their group by
        ``order``, then digest; missing values come first.  Repeated rows are
        leaves of their own each.  Other columns are kept, except that ``tree``,
        ``n``, ``at``, ``proof`` and ``subroot`` are replaced.
        """
        tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
        kept = rows.drop("tree", "n", "at", "proof", "subroot", "place", "part", "first", "before", "run", "siblings",
                         "rest", "members")
        leaves = number_leaves(kept.withColumn("tree", tree), order)
        levels, subroots = grow(leaves)
        tops = number_leaves(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("digest")),
                             ["of"])
        upper_levels, root = grow(tops)
        nothing = F.array().cast("array<struct<before:string,after:string>>")
        above = add_proofs(tops, upper_levels, root.select("tree", nothing.alias("proof")))
        above = stage(above.select(F.col("of").alias("tree"), "proof", F.col("digest").alias("subroot")), "subroots")
        found = root.first()
        return Manifest(add_proofs(leaves, levels, above).select(*kept.columns, "subroot", "proof"),
                        found.root if found else None)
