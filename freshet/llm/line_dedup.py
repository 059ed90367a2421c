"""Reversible removal of repeated lines: sharded cuckoo filters in front of exact reference tables."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.cuckoo import CuckooFilter
from freshet.sources.staging import stage

# Line keys that one shard, and so one group in a task's memory, holds on average at most.
SHARD_KEYS = 100_000


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A 128-bit key of a line without blanks at its ends and with ASCII letters lower-cased; None if too short."""
    line = line.strip().lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return hashlib.md5(line, usedforsecurity=False).digest()


def line_references(docs: DataFrame, text: str, row_id: str, min_chars: int) -> DataFrame:
    """``key`` and ``doc`` once for every line text of every document."""
    def run(batches):
        for batch in batches:
            ids, keys = [], []
            for i, t in enumerate(batch.column(1).to_pylist()):
                own = {line_key(line, min_chars) for line in (t or "").encode().split(b"\n")} - {None}
                keys += own
                ids += [i] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), batch.column(0).take(pa.array(ids, pa.int64()))],
                                             names=["key", "doc"])

    source = docs.select(F.col(f"`{row_id}`").alias("doc"), F.col(f"`{text}`")).where("doc IS NOT NULL")
    return source.mapInArrow(run, f"key binary, doc {source.schema['doc'].dataType.simpleString()}").distinct()


@dataclass
class LineIndex:
    """The lines of all documents inserted so far.

    ``references`` has one row for each document and line key, ``shared`` the
    number of documents and the smallest document id of keys that several hold.
    ``filters`` has the cuckoo filters of all keys, one or more to a shard, and
    ``places`` the number of the filter that each key was added to.  The number of
    ``shards`` grows with the keys.
    Each change gives a new index and leaves this one as it is.

    Documents without an id hold no lines and lose none.  Rows that repeat an id
    are one document.  Insert a document again only after deleting it.
    """

    references: DataFrame
    shared: DataFrame
    filters: DataFrame
    places: DataFrame
    min_chars: int = 10
    shards: int = 1

    @classmethod
    def empty(cls, spark: SparkSession, id_type: str = "long", min_chars: int = 10) -> LineIndex:
        def table(schema: str) -> DataFrame:
            return spark.createDataFrame([], schema)

        return cls(table(f"key binary, doc {id_type}"), table(f"key binary, docs long, first {id_type}"),
                   table("shard int, place int, filter binary"), table("key binary, place int"), min_chars)

    def insert(self, docs: DataFrame, text: str = "text", row_id: str = "doc_id") -> LineIndex:
        """The index with the lines of ``docs``, whose ids are new to it.

        Only keys that a filter knows are looked up among the old references.
        Those not found there were known by mistake and are added like the others.
        """
        new = stage(line_references(docs, text, row_id, self.min_chars), "line-references")
        needed = -(-(new.count() + self.places.count()) // SHARD_KEYS)
        return (self if needed <= self.shards else self._spread(2 * needed))._add(new)

    def _spread(self, shards: int) -> LineIndex:
        """The index with its keys in new filters of that many shards."""
        if self.places.isEmpty():
            return replace(self, shards=shards)
        keys = self.places.select("key", F.lit(0).cast("long").alias("docs"),
                                  F.lit(None).cast(self.references.schema["doc"].dataType).alias("first"),
                                  F.lit(False).alias("known"), F.lit(None).cast("int").alias("place"))
        filled = stage(replace(self, shards=shards, filters=self.filters.limit(0))._filtered(keys, update_filters), "line-filters")
        return replace(self, shards=shards, filters=filled.where("key IS NULL").select("shard", "place", "filter"),
                       places=filled.where("key IS NOT NULL").select("key", "place"))

    def _add(self, new: DataFrame) -> LineIndex:
        counts = new.groupBy("key").agg(F.count("*").alias("docs"), F.min("doc").alias("first")).withColumns(
            {"known": F.lit(False), "place": F.lit(None).cast("int")})
        old = None
        if not self.references.isEmpty():
            counts = stage(self._filtered(counts, probe_filters).drop("filter"), "probed-lines")
            old = stage(self.references.join(counts.where("known").select("key"), "key", "left_semi")
                        .groupBy("key").agg(F.count("*").alias("docs"), F.min("doc").alias("first")), "known-lines")
            counts = counts.drop("known").join(old.select("key", F.lit(True).alias("known")), "key", "left").withColumn(
                "known", F.coalesce("known", F.lit(False)))
        filled = stage(self._filtered(counts, update_filters), "line-filters")
        counts = filled.where("key IS NOT NULL")
        merged = counts.select("key", "docs", "first")
        merged = merged if old is None else merged.unionByName(old)
        shared = merged.groupBy("key").agg(F.sum("docs").alias("docs"), F.min("first").alias("first")).where("docs > 1")
        shared = self.shared.join(counts.where("known").select("key"), "key", "left_anti").unionByName(shared)
        return LineIndex(self.references.unionByName(new), stage(shared, "shared-lines"),
                         filled.where("key IS NULL").select("shard", "place", "filter"),
                         self.places.unionByName(counts.where("NOT known").select("key", "place")), self.min_chars, self.shards)

    def delete(self, ids: DataFrame) -> LineIndex:
        """The index as if the documents with these ids (first column) had never been inserted."""
        gone = ids.select(F.col(ids.columns[0]).alias("doc")).where("doc IS NOT NULL").distinct()
        kept = stage(self.references.join(gone, "doc", "left_anti").select("key", "doc"), "line-references")
        touched = stage(self.references.join(gone, "doc", "left_semi").select("key").distinct(), "touched-lines")
        left = stage(kept.join(touched, "key", "left_semi").groupBy("key").agg(
            F.count("*").alias("docs"), F.min("doc").alias("first")), "line-counts")
        shared = self.shared.join(touched, "key", "left_anti").unionByName(left.where("docs > 1"))
        lost = stage(touched.join(left, "key", "left_anti").join(self.places, "key"), "lost-lines")
        places = stage(self.places.join(lost, "key", "left_anti"), "line-places")
        lost = lost.withColumns({"docs": F.lit(0).cast("long"), "first": F.lit(None).cast(kept.schema["doc"].dataType),
                                 "known": F.lit(True)})
        filters = self._filtered(lost, shrink_filters).where("key IS NULL").select("shard", "place", "filter")
        return LineIndex(kept, stage(shared, "shared-lines"), stage(filters, "line-filters"), places, self.min_chars,
                         self.shards)

    def _filtered(self, counts: DataFrame, change) -> DataFrame:
        """``counts`` with new ``known`` and ``place``, and rows without a key that hold the shards' changed filters."""
        kind = counts.schema["first"].dataType.simpleString()
        shard = F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int")
        return (counts.withColumn("shard", shard).groupBy("shard").cogroup(self.filters.groupBy("shard"))
                .applyInArrow(change, f"shard int, key binary, docs long, first {kind}, known boolean, place int, filter binary"))

    def drop_repeated(self, docs: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
        """``docs`` (all inserted) without the lines that a document with a smaller id holds.

        New columns: ``n_lines`` before, ``n_dropped``, ``kept_text``.  A NULL or
        empty text is one empty line.
        """
        lines = line_references(docs, text, row_id, self.min_chars)
        drops = (lines.join(self.shared, "key").where(F.col("doc") != F.col("first"))
                 .groupBy("doc").agg(F.collect_list("key").alias("_drops")))
        return remove_lines(docs.join(drops, F.col(f"`{row_id}`") == F.col("doc"), "left").drop("doc"), text, self.min_chars)


def shard_hashes(table: pa.Table) -> np.ndarray:
    """The first 8 bytes of each key."""
    return np.frombuffer(b"".join(table.column("key").to_pylist()), np.uint64)[::2]


def changed(counts: pa.Table, known: np.ndarray, places: list, shard: int, filters: list[CuckooFilter]) -> pa.Table:
    n, m = counts.num_rows, len(filters)
    docs, first = counts.column("docs"), counts.column("first")
    return pa.table({
        "shard": pa.array([shard] * (n + m), pa.int32()),
        "key": pa.array(counts.column("key").to_pylist() + [None] * m, pa.binary()),
        "docs": pa.chunked_array([*docs.chunks, pa.nulls(m, docs.type)]),
        "first": pa.chunked_array([*first.chunks, pa.nulls(m, first.type)]),
        "known": pa.array([*known.tolist(), *[None] * m], pa.bool_()),
        "place": pa.array([*places, *range(m)], pa.int32()),
        "filter": pa.array([None] * n + [f.to_bytes() for f in filters], pa.binary())})


def open_filters(filters: pa.Table) -> list[CuckooFilter]:
    """One shard's filters in the order of their numbers."""
    return [CuckooFilter(table=f) for f in filters.sort_by("place").column("filter").to_pylist()]


def probe_filters(key: tuple, counts: pa.Table, filters: pa.Table) -> pa.Table:
    """Look up one shard's keys."""
    hashes = shard_hashes(counts)
    known = np.zeros(len(hashes), bool)
    for f in open_filters(filters):
        known |= f.contains(hashes)
    return changed(counts, known, [None] * len(hashes), key[0].as_py(), [])


def update_filters(key: tuple, counts: pa.Table, filters: pa.Table) -> pa.Table:
    """Add one shard's unknown keys to the filter with most room or to a new one."""
    held = open_filters(filters)
    known = np.array(counts.column("known").to_pylist(), bool)
    fresh = shard_hashes(counts)[~known]
    place = max(range(len(held)), key=lambda i: held[i].room(), default=None)
    if len(fresh) and (place is None or held[place].room() < len(fresh)):
        place = len(held)
        held.append(CuckooFilter(2 * len(fresh)))
    if len(fresh):
        held[place].add(fresh)
    return changed(counts, known, [None if k else place for k in known], key[0].as_py(), held)


def shrink_filters(key: tuple, counts: pa.Table, filters: pa.Table) -> pa.Table:
    """Take one shard's keys out of the filters that they were added to."""
    held = open_filters(filters)
    hashes, places = shard_hashes(counts), np.array(counts.column("place").to_pylist(), int)
    for i, f in enumerate(held):
        f.remove(hashes[places == i])
    return changed(counts, np.ones(counts.num_rows, bool), places.tolist(), key[0].as_py(), held)


def remove_lines(docs: DataFrame, text: str, min_chars: int) -> DataFrame:
    """``docs`` without the lines whose keys are listed in ``_drops``."""
    names = ["n_lines", "n_dropped", "kept_text"]
    kept = [c for c in docs.columns if c not in names and c != "_drops"]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("_text"), "_drops")
    schema = docs.select(*[F.col(f"`{c}`") for c in kept]).schema.add("n_lines", "long").add("n_dropped", "long").add(
        "kept_text", "string")

    def run(batches):
        for batch in batches:
            out = []
            for t, drops in zip(batch.column(len(kept)).to_pylist(), batch.column(len(kept) + 1).to_pylist(), strict=True):
                lines = (t or "").encode().split(b"\n")
                left, drops = lines, set(drops or ())
                if drops:
                    left = [line for line in lines if line_key(line, min_chars) not in drops]
                out.append((len(lines), len(lines) - len(left), b"\n".join(left).decode()))
            columns = zip(*out, strict=True) if out else [[], [], []]
            types = [pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)],
                                              *[pa.array(c, k) for c, k in zip(columns, types, strict=True)]],
                                             names=[*kept, *names])

    return source.mapInArrow(run, schema)
