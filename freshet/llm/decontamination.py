"""Benchmark decontamination: finding and removing training text that repeats test items."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshet.llm.arrow_text import SLICE_BYTES, Words, add_text_columns
from freshet.sources.staging import stage

# Bytes of benchmark text whose windows are sent to every task at once, as about five times as many bytes.
# Larger benchmarks take several passes.
BLOCK_BYTES = 64 << 20

_SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
_FOUND = {"spans": T.ArrayType(_SPAN), "items": T.ArrayType(T.StringType())}


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 10,
                        item_id: str = "item_id", item_text: str = "text", keep_text: bool = True,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with what each text shares with the ``benchmark`` items.

    Words are runs of ASCII letters (case ignored), digits and non-ASCII
    characters.  A match is any ``window`` consecutive words of an item, or all
    words of an item that has fewer.  New columns: ``n_words``, ``spans`` (word
    ranges inside matches, end exclusive), ``n_hit`` (their words), ``items`` (ids
    of the matching items, sorted as strings), ``n_items``, ``items_sha256`` (of
    the ids joined by commas), ``contaminated``.  They replace columns of the same name.

    NULL and empty texts have no words and match nothing, on either side.  Items
    without an id count in ``n_hit`` but are not listed.  Repeated rows are
    judged each; repeated items give the same matches.

    The hashes of the items' windows are a sorted set in every task.  A benchmark
    over ``block_bytes`` is cut into blocks, and the documents pass them one by one.
    """
    items = benchmark.select(F.col(f"`{item_id}`").cast("string").alias("id"), F.col(f"`{item_text}`").alias("text"))
    items = items.where(F.length("text") > 0).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    # One column holds the other columns, so none of their names can clash with those added here.
    kept = [c for c in docs.columns if c != text]
    row = F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)])
    found = docs.select(row.alias("row"), F.col(f"`{text}`").alias("text"),
                        *[F.array().cast(kind).alias(f"all_{name}") for name, kind in _FOUND.items()])
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k) if blocks > 1 else items
        windows = BenchmarkWindows.of(((r.id, r.text) for r in block.toLocalIterator()), window)
        found = scan(found, windows, keep_text or k < blocks - 1)
        if k < blocks - 1:
            found = stage(found.drop("n_words"), "benchmark-hits")
    return summarize(found, kept, text if keep_text else None)


@dataclass
class BenchmarkWindows:
    """The windows of a block of items, in flat arrays.

    ``words`` has the items' words, each with a blank after it; word ``i`` starts
    at byte ``starts[i]`` and belongs to item ``owner[i]`` of ``ids``.  ``by_length`` has, for each window length, the sorted hashes of all
    windows and the first word of each.
    """

    ids: list[str | None]
    words: np.ndarray
    starts: np.ndarray
    owner: np.ndarray
    by_length: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, items: Iterable[tuple[str | None, str]], window: int) -> BenchmarkWindows:
        ids: list = []
        parts: list = [(np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int32))]
        hashes: dict[int, list] = {}
        n_words = 0
        for texts in slices(items, ids):
            words = Words(pa.array(texts, pa.string()))
            sizes = np.diff(words.first)
            for length, hashed, inside in words.windows(window):
                at = np.flatnonzero(inside & ((length == window) | (sizes[words.text[:len(hashed)]] == length)))
                if len(at):
                    hashes.setdefault(length, []).append((hashed[at], (at + n_words).astype(np.int32)))
            parts.append((*packed(words), (words.text + len(ids) - len(texts)).astype(np.int32)))
            n_words += len(words.starts)
        text, lengths, owner = (np.concatenate(p) for p in zip(*parts, strict=True))
        starts = np.concatenate([[0], np.cumsum(lengths + 1)]).astype(np.uint32)
        by_length = {}
        for length, found in hashes.items():
            hashed, at = (np.concatenate(p) for p in zip(*found, strict=True))
            order = np.argsort(hashed, kind="stable")
            by_length[length] = (hashed[order], at[order])
        return cls(ids, text, starts, owner, by_length)

    def phrases(self, length: int, hashed: np.uint64) -> dict[bytes, list[int]]:
        """The different windows with one hash, and the numbers of the items that hold each."""
        hashes, at = self.by_length[length]
        out: dict[bytes, set] = {}
        for i in at[np.searchsorted(hashes, hashed): np.searchsorted(hashes, hashed, "right")]:
            out.setdefault(self.words[self.starts[i]: self.starts[i + length] - 1].tobytes(), set()).add(int(self.owner[i]))
        return {phrase: sorted(owners) for phrase, owners in out.items()}


def slices(items: Iterable[tuple[str | None, str]], ids: list) -> Iterable[list[str]]:
    """The items' texts in lists of about ``SLICE_BYTES``; their ids are added to ``ids``."""
    texts, size = [], 0
    for item, text in items:
        ids.append(item)
        texts.append(text)
        size += len(text)
        if size >= SLICE_BYTES:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def packed(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words with a blank after each, and the words' lengths."""
    lengths = words.ends - words.starts
    out = np.full(lengths.sum() + len(lengths), ord(" "), np.uint8)
    before = np.cumsum(lengths) - lengths
    inside = np.arange(lengths.sum())
    out[inside + np.repeat(np.arange(len(lengths)), lengths)] = words.data[inside + np.repeat(words.starts - before, lengths)]
    return out, lengths


def scan(docs: DataFrame, windows: BenchmarkWindows, keep_text: bool) -> DataFrame:
    """``docs`` with ``n_words``, and the matches with ``windows`` added to ``all_spans`` and ``all_items``."""
    shared = docs.sparkSession.sparkContext.broadcast(windows)
    fields = T.StructType([T.StructField("n_words", T.LongType()), *[T.StructField(n, kind) for n, kind in _FOUND.items()]])

    def start():
        index = shared.value
        marks, seen = {}, {}
        for length, (known, _) in index.by_length.items():
            # A bit map about an eighth full passes over most other windows.
            bits = min(26, len(known).bit_length() + 3)
            marks[length] = (np.zeros(1 << bits, bool), np.uint64(64 - bits), known)
            marks[length][0][known >> np.uint64(64 - bits)] = True

        def work(texts: pa.Array) -> list:
            words = Words(texts)
            spans: list[list] = [[] for _ in range(len(texts))]
            owners: list[set] = [set() for _ in range(len(texts))]
            for length, hashes, inside in words.windows(max(index.by_length, default=0)):
                if length not in marks:
                    continue
                marked, shift, known = marks[length]
                at = np.flatnonzero(marked[hashes >> shift] & inside)
                place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
                for i in at[known[place] == hashes[at]]:
                    key = (length, int(hashes[i]))
                    if key not in seen:
                        seen[key] = index.phrases(length, hashes[i])
                    if same := seen[key].get(words.phrase(i, length)):
                        of, first = words.text[i], int(i - words.first[words.text[i]])
                        owners[of].update(same)
                        if spans[of] and spans[of][-1][0] <= first <= spans[of][-1][1]:
                            before = spans[of].pop()
                            spans[of].append((before[0], max(before[1], first + length)))
                        else:
                            spans[of].append((first, first + length))
            return [np.diff(words.first), spans, [[index.ids[k] for k in sorted(o)] for o in owners]]

        return work

    found = add_text_columns(docs, "text", fields, start, keep_text)
    return found.withColumns({f"all_{name}": F.concat(f"all_{name}", name) for name in _FOUND}).drop(*_FOUND)


def summarize(found: DataFrame, kept: list[str], text: str | None) -> DataFrame:
    """The columns ``kept`` and ``text`` with the figures of each document."""
    none = F.array().cast(_FOUND["spans"])

    def join(so_far: Column, span: Column) -> Column:
        last = F.try_element_at(so_far, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when(F.size(so_far) == 0, F.array(span)).when(span["start"] > last["end"], F.concat(so_far, F.array(span)))
                .otherwise(F.concat(F.slice(so_far, F.lit(1), F.size(so_far) - 1), F.array(longer))))

    figures = {
        "n_words": F.col("n_words"),
        "spans": F.aggregate(F.array_sort("all_spans"), none, join),
        "items": F.array_sort(F.array_distinct(F.array_compact("all_items")))}
    found = found.select("row", *(["text"] if text else []), *[c.alias(n) for n, c in figures.items()])
    figures = {
        **{n: F.col(n) for n in figures},
        "n_hit": F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]),
        "n_items": F.size("items").cast("long"),
        "items_sha256": F.sha2(F.array_join("items", ","), 256),
        "contaminated": F.size("spans") > 0}
    old = [F.col("row").getField(f"c{i}").alias(c) for i, c in enumerate(kept) if c.lower() not in figures]
    return found.select(*old, *([F.col("text").alias(text)] if text else []), *[c.alias(n) for n, c in figures.items()])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose text shares no window with the ``benchmark``; columns stay as they are."""
    marked = find_benchmark_text(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                                             F.col(f"`{text}`").alias("_text")), benchmark, "_text",
                                 keep_text=False, **options)
    return marked.where("not contaminated").select("row.*")
