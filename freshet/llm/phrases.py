"""Collocations: frequent phrases whose words belong together, found with stripes of next-word counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshet.llm.arrow_text import SLICE_BYTES, Words, byte_slices, mix, text_bytes
from freshet.sources.staging import stage

LONGEST = 4
# Bits of the map that tells tasks which shorter phrases are frequent: 16 MB, whatever the corpus.
MAP_BITS = 27
PAGE_BITS = 16
# Counter entries that a task gathers before it passes them on, and words whose counters are merged in one group.
TASK_ENTRIES = 1 << 22
GROUP_WORDS = 1 << 20

_CLASS = np.zeros(256, np.uint8)
_CLASS[[0x20, 0x09]] = 1
_CLASS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32


class PieceWords(Words):
    """The words of a slice of texts, in pieces that ``. , ; : ! ?`` and line breaks end.

    As for ``Words``, but a word is all between blanks and tabs, ``text`` holds
    the number of a word's piece, and the hashes depend on the language.
    """

    def __init__(self, texts: pa.Array, languages: pa.Array):
        data, offsets = text_bytes(texts)
        self.data = _SMALL[data]
        kind = _CLASS[data]
        inside = kind == 0
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        before[edges], after[edges - 1] = False, False
        self.starts, self.ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.text = np.cumsum(kind == 2)[self.starts] + self.owner
        self.hashes = self._hashes()
        names = languages.dictionary_encode()
        salt = np.array([hash_name(n) for n in names.dictionary.to_pylist()], np.uint64)
        self.language = names.indices.to_numpy()[self.owner]
        if len(self.hashes):
            self.hashes = mix(self.hashes ^ salt[self.language])


def hash_name(name: str) -> int:
    value = 0
    for byte in name.encode():
        value = (value * 257 + byte + 1) % 2**61
    return value


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[PieceWords]:
    """The words of all rows (``text``, ``language``), a slice at a time."""
    for batch in batches:
        for part in byte_slices(batch, 0, SLICE_BYTES):
            yield PieceWords(part.column(0), part.column(1))


def count_words(texts: DataFrame) -> DataFrame:
    """``language``, ``word``, its ``hash`` and how often it occurs (``f``)."""
    def run(batches):
        for batch in batches:
            for part in byte_slices(batch, 0, SLICE_BYTES):
                words = PieceWords(part.column(0), part.column(1))
                hashes, at, counts = np.unique(words.hashes, return_index=True, return_counts=True)
                names = [words.data[a:b].tobytes() for a, b in zip(words.starts[at], words.ends[at], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(1).take(pa.array(words.owner[at])), pa.array(names, pa.binary()).cast(pa.string()),
                     pa.array(hashes.view(np.int64)), pa.array(counts)], names=["language", "word", "hash", "f"])

    found = texts.mapInArrow(run, "language string, word string, hash long, f long")
    return found.groupBy("language", "word").agg(F.first("hash").alias("hash"), F.sum("f").alias("f"))


def bit_of(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes) >> np.uint64(64 - MAP_BITS)


def frequent_map(hashes: DataFrame) -> np.ndarray:
    """A bit map of all ``hash`` values.

    Each page of the map is filled by one group.  The driver receives the pages
    only, 2**MAP_BITS bits at most.  A crowded map lets more phrases through to
    the exact counters, but never stops one.
    """
    def number(batches):
        for batch in batches:
            bits = bit_of(batch.column(0).to_numpy().view(np.uint64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bits >> PAGE_BITS), pa.array(bits % (1 << PAGE_BITS))],
                                             names=["page", "bit"])

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << PAGE_BITS, np.uint8)
        bits[table.column("bit").to_numpy()] = 1
        return pa.table({"page": pa.array([key[0].as_py()], pa.int64()), "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    out = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    pages = (hashes.select("hash").mapInArrow(number, "page long, bit long").distinct()
             .groupBy("page").applyInArrow(fill, "page long, bits binary"))
    size = 1 << (PAGE_BITS - 3)
    for page, bits in pages.collect():
        out[page * size:(page + 1) * size] = np.frombuffer(bits, np.uint8)
    return out


class Stripes:
    """Next-word counters by prefix, as parallel arrays sorted by phrase (prefix and next word)."""

    def __init__(self):
        self.parts, self.entries = [], 0

    def add(self, phrase: np.ndarray, prefix: np.ndarray, following: np.ndarray, count: np.ndarray | None = None) -> None:
        """Add the counters of other stripes (``count`` of 1 each if not given)."""
        phrase, at, inverse, counts = np.unique(phrase, return_index=True, return_inverse=True, return_counts=True)
        if count is not None:
            counts = np.zeros(len(phrase), np.int64)
            np.add.at(counts, inverse, count)
        self.parts.append((phrase, prefix[at], following[at], counts))
        self.entries += len(phrase)

    def merge(self) -> tuple[np.ndarray, ...]:
        """All counters added up element by element: phrase, prefix, next word and count."""
        if len(self.parts) > 1:
            joined = [np.concatenate(c) for c in zip(*self.parts, strict=True)]
            self.parts, self.entries = [], 0
            self.add(*joined)
        return self.parts[0] if self.parts else tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.uint64, np.int64))


def count_phrases(texts: DataFrame, length: int, shorter: DataFrame, least: int, groups: int) -> DataFrame:
    """Phrases of ``length`` words that occur ``least`` times: ``prefix``, ``next`` (its last word), ``hash`` and ``f``.

    Each prefix keys a stripe, the counter of the words that follow it.  Tasks
    count their own texts into stripes, which are then merged element by element.
    A phrase is only counted where both phrases one word shorter are frequent
    (``shorter``).  A stripe is dealt to ``groups`` by prefix and, in 16 parts, by
    next word, so that a very common prefix is no burden on one task.
    """
    known = texts.sparkSession.sparkContext.broadcast(frequent_map(shorter))

    def flush(stripes: Stripes) -> Iterator[pa.RecordBatch]:
        phrase, prefix, following, counts = stripes.merge()
        group = (mix(prefix + (following >> np.uint64(60))) % np.uint64(groups)).astype(np.int32)
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(groups + 1))
        used = np.flatnonzero(np.diff(edges))
        columns = [[x[order[edges[g]:edges[g + 1]]].tobytes() for g in used] for x in (phrase, prefix, following, counts)]
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *[pa.array(c, pa.binary()) for c in columns]],
                                         names=["part", "phrase", "prefix", "next", "f"])

    def count(batches):
        stripes = Stripes()
        for words in slices(batches):
            rolled = {n: (r, inside) for n, r, inside in words.windows(length) if n >= length - 1}
            if length not in rolled:
                continue
            before, (phrase, inside) = rolled[length - 1][0], rolled[length]
            bits = bit_of(before)
            frequent = (known.value[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1
            at = np.flatnonzero(inside & (frequent[:-1] & frequent[1:]).astype(bool))
            stripes.add(phrase[at], before[at], words.hashes[at + length - 1])
            if stripes.entries > TASK_ENTRIES:
                stripes.merge()
                if stripes.entries > TASK_ENTRIES // 2:
                    yield from flush(stripes)
                    stripes = Stripes()
        yield from flush(stripes)

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes = Stripes()
        for batch in batches:
            for row in zip(*[batch.column(c).to_pylist() for c in ("phrase", "prefix", "next", "f")], strict=True):
                stripes.parts.append(tuple(np.frombuffer(x, t) for x, t in zip(
                    row, (np.uint64, np.uint64, np.uint64, np.int64), strict=True)))
        phrase, prefix, following, counts = stripes.merge()
        keep = counts >= least
        yield pa.RecordBatch.from_arrays(
            [pa.array(prefix[keep].view(np.int64)), pa.array(following[keep].view(np.int64)),
             pa.array(phrase[keep].view(np.int64)), pa.array(counts[keep])], names=["prefix", "next", "hash", "f"])

    found = texts.mapInArrow(count, "part int, phrase binary, prefix binary, next binary, f binary")
    return found.groupBy("part").applyInArrow(merge, "prefix long, next long, hash long, f long")


def frequent_phrases(docs: DataFrame, text: str = "text", language: str = "lang", least: int = 30) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to four words that occur ``least`` times, and the number of words per language.

    Phrases: ``lang``, ``words`` (array) and ``f``.  Words are lower-cased (A-Z)
    and lie between blanks, tabs and marks; no phrase crosses a mark or a line
    break.  NULL texts count as empty, missing languages as ``und``.  Repeated
    rows count each.  Phrases are told apart by 64-bit hashes of their words.
    """
    texts = docs.select(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"),
                        F.coalesce(F.col(f"`{language}`").cast("string"), F.lit("und")).alias("language"))
    words = stage(count_words(texts), "words")
    totals = words.groupBy("language").agg(F.sum("f").alias("n"))
    vocabulary = stage(words.where(F.col("f") >= least), "frequent-words")
    groups = 128 + (totals.agg(F.sum("n")).first()[0] or 0) // GROUP_WORDS
    shorter = vocabulary.select("language", F.array("word").alias("words"), "hash", "f")
    found = shorter
    for length in range(2, LONGEST + 1):
        counted = count_phrases(texts, length, shorter, least, groups)
        shorter = stage(counted.join(shorter.select("language", "words", F.col("hash").alias("prefix")), "prefix")
                        .join(vocabulary.select("word", F.col("hash").alias("next")), "next")
                        .select("language", F.concat("words", F.array("word")).alias("words"), "hash", "f"), "phrases")
        found = found.unionByName(shorter)
    return found.select(F.col("language").alias("lang"), "words", "f"), totals.withColumnRenamed("language", "lang")


def score_phrases(phrases: DataFrame) -> DataFrame:
    """How firmly the words of each phrase belong together: ``a`` (occurrences), ``l``, ``r`` and ``score``.

    Cutting a phrase in two gives ``l`` and ``r``, the occurrences of both parts,
    and the score 2,000,000 a / (l + r), rounded down.  The cut with the lowest
    score counts, of equal ones the first.
    """
    size = F.size("words")
    cut = phrases.where(size > 1).select("lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cut = cut.withColumn("head", F.slice("words", F.lit(1), F.col("k"))).withColumn(
        "tail", F.slice("words", F.col("k") + 1, F.lit(LONGEST)))
    for part, total in (("head", "l"), ("tail", "r")):
        cut = cut.join(phrases.select("lang", F.col("words").alias(part), F.col("f").alias(total)), ["lang", part])
    # Decimals, as the product may not fit into 64 bits.
    score = F.expr("(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0))) div (cast(l as decimal(19, 0)) + r)")
    best = F.min_by(F.struct("l", "r", "score"), F.struct("score", "k"))
    return (cut.withColumn("score", score).groupBy("lang", "words").agg(F.first("a").alias("a"), best.alias("cut"))
            .select("lang", "words", "a", "cut.*"))


def drop_fragments(scored: DataFrame, phrases: DataFrame, share: int = 80) -> DataFrame:
    """``scored`` without phrases that mostly occur inside one longer phrase (in ``share`` per cent of cases or more).

    The longer one needs only one more word: a phrase longer still occurs no more often.
    """
    size = F.size("words")
    within = phrases.where(size > 2).select("lang", "f", F.explode(F.array(
        F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"))
    longest = within.groupBy("lang", "words").agg(F.max("f").alias("longer"))
    firm = F.coalesce(F.col("longer"), F.lit(0)).cast("decimal(19, 0)") * 100 < F.col("a").cast("decimal(19, 0)") * share
    return scored.join(longest, ["lang", "words"], "left").where(firm).drop("longer")


def top_collocations(docs: DataFrame, text: str = "text", language: str = "lang", least: int = 30,
                     most: int = 2000) -> DataFrame:
    """The ``most`` firmest phrases of two to four words in each language, with their counts and rank.

    See ``frequent_phrases``, ``score_phrases`` and ``drop_fragments``.  Ties in
    the score go to the more frequent phrase, then to the first in byte order.
    An empty table gives no phrases.
    """
    phrases, totals = frequent_phrases(docs, text, language, least)
    kept = drop_fragments(score_phrases(phrases), phrases).withColumn("phrase", F.array_join("words", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
