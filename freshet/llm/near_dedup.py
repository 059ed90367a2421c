"""Near-duplicate documents: weighted minhash signatures by dart throwing, banded joins and exact checks."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshet.llm.arrow_text import Words, add_text_columns, mix
from freshet.operators.components import connected_components
from freshet.sources.staging import stage

# A pair of similarity s shares a band with probability 1 - (1 - s**ROWS)**BANDS: 0.9999 at 0.8.
BANDS, ROWS = 24, 5
# Counters for word runs, and how many holders of one run are joined in one part.
COUNTERS, PART = 1 << 20, 1024

_DARTS_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers from 0 to 1."""
    return (x >> np.uint64(11)) * 2.0**-53


def repeat_index(times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as ``times`` says, and the number of the repeat."""
    index = np.repeat(np.arange(len(times)), times)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(times) - times, times)


def dart_signatures(elements: np.ndarray, owners: np.ndarray, n_owners: int, size: int,
                    weights: np.ndarray | None = None) -> np.ndarray:
    """``size`` minhashes for each of ``n_owners`` weighted sets; sets agree in a place with the probability of
    their weighted Jaccard similarity.

    ``elements`` are hashes, ``owners`` the set of each, ``weights`` positive (1 if
    not given; then repeats of an element do not matter).  Each element owns a
    region, as wide as its weight, along an axis of ranks.  Darts hit every unit
    square of it, in number and place fixed by the square's hash.  A dart falls
    to one of ``size`` places; each keeps its earliest.  Only as many ranks are
    looked at as fill all places of most sets; the rest see twice as many.  A
    set without elements keeps zeros.
    """
    out = np.zeros((n_owners, size), np.uint64)
    if not len(elements):
        return out
    weights = np.ones(len(elements)) if weights is None else weights
    index, column = repeat_index(np.ceil(weights).astype(np.int64))
    keys = mix(elements[index] + column.astype(np.uint64) * _STEP)
    width, owners = np.minimum(weights[index] - column, 1.0), owners[index]
    total = np.bincount(owners, width, n_owners)
    ranks = size * (math.log(size) + 2) / np.maximum(total, 1e-9)
    while len(keys):
        of, row = repeat_index(np.ceil(ranks[owners]).astype(np.int64))
        squares = mix(keys[of] ^ mix(row.astype(np.uint64) + np.uint64(1)))
        dart_of, number = repeat_index(np.searchsorted(_DARTS_CDF, unit(squares)))
        darts = mix(squares[dart_of] + (number.astype(np.uint64) + np.uint64(1)) * _STEP)
        rank, source = row[dart_of] + unit(darts), of[dart_of]
        spot = mix(darts + _STEP)
        inside = (rank < ranks[owners[source]]) & (unit(mix(spot)) < width[source])
        darts, rank = darts[inside], rank[inside]
        place = owners[source[inside]] * size + (spot[inside] % np.uint64(size)).astype(np.int64)
        first = np.full(n_owners * size, np.inf)
        np.minimum.at(first, place, rank)
        won = rank == first[place]
        out.reshape(-1)[place[won]] = darts[won]
        open_sets = np.isinf(first.reshape(n_owners, size)).any(axis=1)
        again = open_sets[owners]
        keys, width, owners = keys[again], width[again], owners[again]
        ranks = ranks * 2
    return out


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text of each; a shorter text is one run."""
    words = Words(texts)
    count = np.diff(words.first)
    hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for length, rolled, inside in words.windows(size):
        text = words.text[: len(rolled)]
        use = inside if length == size else inside & (count[text] == length)
        hashes.append(mix(rolled[use]))
        owners.append(text[use])
    return np.concatenate(hashes), np.concatenate(owners)


def add_bands(docs: DataFrame, text: str, words: int) -> DataFrame:
    """``docs`` without the text, with ``bands``: one hash per band of the signature; none for a text without words."""
    def start():
        powers = np.cumprod(np.full(ROWS, _STEP, np.uint64))

        def work(texts: pa.Array) -> list:
            hashes, owners = shingles(texts, words)
            signs = dart_signatures(hashes, owners, len(texts), BANDS * ROWS).reshape(-1, BANDS, ROWS)
            bands = mix((signs * powers).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            full = np.bincount(owners, minlength=len(texts)) > 0
            return [[b if f else [] for b, f in zip(bands, full, strict=True)]]

        return work

    return add_text_columns(docs, text, T.StructType([T.StructField("bands", T.ArrayType(T.LongType()))]), start, False)


def check_pairs(pairs: DataFrame, texts: DataFrame, words: int, least: float) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) of ``texts`` (``node``, ``text``) whose sets of word runs have a Jaccard
    similarity of ``least`` or more."""
    def run(batches):
        for batch in batches:
            sides = []
            for column in (2, 3):
                hashes, owners = shingles(batch.column(column), words)
                sides.append(np.split(hashes, np.cumsum(np.bincount(owners, minlength=batch.num_rows))[:-1])
                             if (owners[1:] >= owners[:-1]).all() else [hashes[owners == i] for i in range(batch.num_rows)])
            keep = []
            for x, y in zip(*sides, strict=True):
                x, y = np.unique(x), np.unique(y)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both >= least * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    a = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return (pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(run, pairs.select("a", "b").schema))


def near_duplicate_classes(docs: DataFrame, text: str = "text", row_id: str = "doc_id", words: int = 5,
                           least: float = 0.8) -> DataFrame:
    """The near-duplicate class of every distinct row (id and text) of ``docs``.

    Columns: ``key`` of the row, its id, ``class_key`` and ``class_id`` of the
    class, ``class_size`` in distinct rows.

    Documents belong to one class if a chain of links joins them.  A link is a
    Jaccard similarity of ``least`` or more between the sets of ``words``
    consecutive words (case ignored; a shorter text is one such run).  The key
    of a class is that of its row with the smallest id, missing ids last.  Texts
    without words, NULL included, are in a class of their own each.

    Equal texts are one node from the start.  Nodes whose signatures share a
    band are candidates.  Each is first compared with one member of the band
    only, the one that shares most bands, mostly the original.  Groups of a band
    that are then still in different classes are searched in full by rare word
    runs.  So the pairs compared grow with a group's size, not with its square.
    """
    rows = docs.select(row_key(row_id, text).alias("key"), F.col(f"`{row_id}`").alias(row_id),
                       F.md5(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("node"), F.lower(F.col(f"`{text}`")).alias("text"))
    rows = stage(add_bands(rows, "text", words), "signatures")
    nodes = rows.where(F.size("bands") > 0).groupBy("node").agg(F.first("bands").alias("bands"))
    banded = stage(nodes.select("node", F.explode("bands").alias("band")), "bands")
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    banded = stage(banded.join(shared, "band"), "shared-bands")
    reach = banded.groupBy("node").agg(F.sum("members").alias("reach"))
    texts = stage(docs.select(F.md5(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("node"),
                              F.lower(F.col(f"`{text}`")).alias("text")).join(reach, "node", "left_semi")
                  .groupBy("node").agg(F.first("text").alias("text")), "candidate-texts")

    hubs = banded.join(reach, "node").groupBy("band").agg(F.max_by("node", F.struct("reach", "node")).alias("a"))
    links = stage(check_pairs(pair_up(banded, hubs), texts, words, least), "links")
    classes = stage(connected_components(links), "classes")
    rooted = banded.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    apart = stage(rooted.join(split, "band", "left_semi").select("node", "root").distinct(), "split-groups")
    pairs = stage(pairs_by_rare_runs(apart, texts, words, least), "rare-run-pairs")
    known = classes.select(F.col("node").alias("a"), F.col("root").alias("b"))
    classes = stage(connected_components(known.unionByName(check_pairs(pairs, texts, words, least))), "classes")

    group = F.when(F.size("bands") == 0, F.col("key")).otherwise(F.coalesce("root", "node"))
    rows = rows.join(classes, "node", "left").select("key", row_id, group.alias("group"))
    first = rows.groupBy("group").agg(F.min(F.struct(F.col(row_id).isNull(), row_id, "key")).alias("first"),
                                      F.count_distinct("key").alias("class_size"))
    return rows.distinct().join(first, "group").select(
        "key", row_id, F.col("first.key").alias("class_key"), F.col(f"first.{row_id}").alias("class_id"), "class_size")


def row_key(row_id: str, text: str) -> Column:
    """A key for the id and text of a row, never NULL; only repeated rows share one."""
    return F.md5(F.concat(F.coalesce(F.col(f"`{row_id}`").cast("string"), F.lit("-")), F.lit("\n"),
                          F.coalesce(F.concat(F.lit("t"), F.col(f"`{text}`")), F.lit("-"))))


def pair_up(banded: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct pairs of a node and one of the ``members`` (``a``) of a band it is in."""
    return banded.join(members, "band").where("a != node").select(
        F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()


def text_runs(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different word runs of each text, and the text of each."""
    hashes, owners = shingles(texts, words)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], owners[new]


def count_runs(texts: DataFrame, words: int) -> np.ndarray:
    """In how many ``texts`` the word runs of each counter occur; a run's counter is its hash modulo ``COUNTERS``."""
    def run(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            hashes, _ = text_runs(batch.column(0), words)
            total += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        for k in range(0, len(used), 1 << 16):
            part = used[k:k + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], names=["counter", "texts"])

    counts = np.zeros(COUNTERS, np.uint32)
    # As many rows as counters at most, whatever the number of texts.
    table = texts.select("text").mapInArrow(run, "counter long, texts long").groupBy("counter").agg(
        F.sum("texts").alias("texts")).toArrow()
    counts[table.column("counter").to_numpy()] = np.minimum(table.column("texts").to_numpy(), 2**32 - 1)
    return counts


def pairs_by_rare_runs(nodes: DataFrame, texts: DataFrame, words: int, least: float) -> DataFrame:
    """Pairs of ``nodes`` (``node``, ``root`` of its class) in different classes, among them all of similarity ``least`` or more.

    The word runs of all texts are put in one order, rare ones first.  From the
    first run that two texts share, both must have enough runs left for the
    overlap that ``least`` asks of their sizes.  So a text is found by its first
    runs only, and what a template repeats on every page mostly comes too late
    to pair the pages up.  Runs that a single text holds are left out.
    """
    sized = nodes.join(nodes.groupBy("root").agg(F.count("*").alias("class_size")), "root")
    source = stage(texts.join(sized, "node").select("text", "node", "root", "class_size"), "split-texts")
    counts = source.sparkSession.sparkContext.broadcast(count_runs(source, words))
    share = least / (1 + least)

    def run(batches):
        for batch in batches:
            hashes, owners = text_runs(batch.column(0), words)
            holders = counts.value[(hashes % np.uint64(COUNTERS)).astype(np.int64)]
            order = np.lexsort((hashes, holders, owners))
            hashes, holders = hashes[order], holders[order]
            size = np.bincount(owners, minlength=batch.num_rows)
            left = np.cumsum(size)[owners] - np.arange(len(owners))
            use = (left >= least * size[owners] - 1e-6) & (holders > 1)
            rows = batch.select([1, 2, 3]).take(pa.array(owners[use]))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(hashes[use].view(np.int64)), pa.array(size[owners[use]]), pa.array(left[use])],
                names=["node", "root", "class_size", "run", "size", "left"])

    runs = stage(source.mapInArrow(run, "node string, root string, class_size long, run long, size long, left long"), "rare-runs")
    held = runs.groupBy("run").agg(F.count("*").alias("holders"), F.min("root").alias("low"), F.max("root").alias("high"),
                                   F.max(F.struct("class_size", "root"))["root"].alias("main")).where("low != high")
    # Members of a run's largest class meet the other classes only; runs with many holders are joined in parts.
    runs = runs.join(held, "run").withColumn("parts", F.ceil(F.col("holders") / PART).cast("int")).withColumn(
        "inner", F.col("root") == F.col("main"))
    shorter = runs.where(F.col("left") >= 2 * share * F.col("size") - 1e-6).select(
        "run", "inner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("node").alias("a"),
        F.col("root").alias("root_a"), F.col("size").alias("size_a"), F.col("left").alias("left_a"))
    longer = runs.select("run", F.explode(F.when(F.col("inner"), F.array(F.lit(False))).otherwise(
        F.array(F.lit(False), F.lit(True)))).alias("inner"), F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"),
        "node", "root", "size", "left")
    enough = share * (F.col("size_a") + F.col("size")) - 1e-6
    return (shorter.join(longer, ["run", "inner", "part"])
            .where((F.col("root_a") != F.col("root")) & (F.col("size_a") <= F.col("size"))
                   & (F.least("left_a", "left") >= enough))
            .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("node")).distinct()
            .withColumnRenamed("node", "b"))


def keep_one_of_each(docs: DataFrame, text: str = "text", row_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` with only the first row of each class of near duplicates; rows repeated with their id count once."""
    classes = near_duplicate_classes(docs, text, row_id, **options)
    kept = classes.where("key = class_key").select("key")
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), row_key(row_id, text).alias("key")).join(kept, "key", "left_semi")
            .dropDuplicates(["key"]).select("row.*"))
