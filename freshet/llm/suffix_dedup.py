"""Removal of long byte strings that occur earlier in the corpus, found with sharded suffix arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.llm.arrow_text import BYTE_CODE, powers, byte_slices, mix, text_bytes
from freshet.llm.suffix_array import suffix_array
from freshet.sources.staging import stage

# Bytes hashed to choose the anchor of a string.
ANCHOR = 32
# Bytes of text whose suffixes are sorted together; only one anchor's strings can exceed it.
SHARD_BYTES = 4 << 20

_PIECE = "anchor long, content long, doc long, start int, size int"
_RANGE = "doc long, start int, end int"


def find_pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut texts into overlapping pieces so that equal strings of ``length`` bytes lie in pieces with one anchor.

    The anchor of a string is the ``ANCHOR`` bytes in it with the smallest hash,
    the first of them if several.  A piece is all of a text whose strings share
    an anchor.  Returned for each piece: hash of the anchor, hash of its bytes and
    of the anchor's place in them, number of the text, start and size.
    """
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    valid = np.zeros(len(data) + 1, np.int8)
    np.add.at(valid, offsets[:-1], 1)
    np.add.at(valid, ends, -1)
    strings = np.flatnonzero(np.cumsum(valid, dtype=np.int8)[:-1] > 0)
    if not len(strings):
        return (np.zeros(0, np.int64),) * 5
    power, inverse = powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODE[data] * power, out=total[1:])
    hashes = mix((total[ANCHOR:] - total[:-ANCHOR]) * inverse[: len(data) - ANCHOR + 1])
    bits = np.uint64(max(20, len(data).bit_length()))
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)  # ties go to the first
    span, reach = length - ANCHOR + 1, 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    at = np.minimum(least[strings], least[strings + span - reach]) & np.uint64((1 << int(bits)) - 1)
    at = at.astype(np.int64)
    first = np.flatnonzero(np.r_[True, (np.diff(at) != 0) | (np.diff(strings) != 1)])
    starts, until = strings[first], strings[np.r_[first[1:] - 1, len(strings) - 1]] + length
    at = at[first]
    place = mix((at - starts).astype(np.uint64) * np.uint64(1 << 20) + (until - starts).astype(np.uint64))
    content = mix((total[until] - total[starts]) * inverse[starts] ^ place)
    text = np.searchsorted(offsets, starts, side="right") - 1
    return hashes[at].view(np.int64), content.view(np.int64), text, starts - offsets[text], until - starts


def cut_pieces(docs: DataFrame, length: int) -> DataFrame:
    """The pieces of every document; a piece that the document holds before is listed without an anchor."""
    def run(batches):
        for batch in batches:
            for part in byte_slices(batch, 1):
                data, offsets = text_bytes(part.column(1).fill_null(""))
                anchor, content, text, start, size = find_pieces(data, offsets, length)
                order = np.lexsort((start, content, text))
                again = np.zeros(len(order), bool)
                again[order[1:]] = (np.diff(content[order]) == 0) & (np.diff(text[order]) == 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(content, pa.int64(), mask=again), part.column(0).take(pa.array(text)),
                     pa.array(start, pa.int32()), pa.array(size, pa.int32())],
                    names=["anchor", "content", "doc", "start", "size"])

    return docs.mapInArrow(run, _PIECE)


def compare_pieces(pieces: DataFrame) -> DataFrame:
    """What the hashes of the pieces tell: those that repeat an earlier one as a whole (``open`` is false), and
    first ones that share their anchor with others and may overlap them (``open``).  Others repeat nothing."""
    def run(batches):
        last = None  # the latest first piece, and whether the one before it has its anchor
        for batch in batches:
            anchor, doc, start, size = (np.asarray(batch.column(k)) for k in (0, 2, 3, 4))
            known = np.asarray(batch.column(1).is_null())
            content = np.asarray(batch.column(1).fill_null(0))
            rows = np.flatnonzero(~known)
            before = (last[0][0], last[0][1]) if last else (None, None)
            same_anchor = np.diff(anchor[rows], prepend=anchor[rows][:1]) == 0
            same = same_anchor & (np.diff(content[rows], prepend=content[rows][:1]) == 0)
            if len(rows):
                same[0] = (anchor[rows[0]], content[rows[0]]) == before
            out = [(doc[k], start[k], size[k], np.zeros(len(k), np.int64), np.zeros(len(k), bool))
                   for k in (np.flatnonzero(known), rows[same])]
            firsts = rows[~same]
            a, d, s, z = (x[firsts] for x in (anchor, doc, start, size))
            if last:
                (a0, _, d0, s0, z0), _ = last
                a, d, s, z = np.r_[a0, a], np.r_[d0, d], np.r_[s0, s], np.r_[z0, z]
            if len(a):
                alike = np.diff(a) == 0
                shared = np.r_[last[1] if last else False, alike] | np.r_[alike, False]
                done = np.flatnonzero(shared[:-1])
                out.append((d[done], s[done], z[done], a[done], np.ones(len(done), bool)))
                c = content[firsts[-1]] if len(firsts) else last[0][1]
                last = ((a[-1], c, d[-1], s[-1], z[-1]), bool(alike[-1]) if len(alike) else bool(last and last[1]))
            yield as_batch(out)
        if last and last[1]:
            (a, _, d, s, z), _ = last
            yield as_batch([tuple(np.array([x]) for x in (d, s, z, a, True))])

    def as_batch(parts):
        doc, start, size, anchor, unsure = (np.concatenate(x) for x in zip(*parts, strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(start + size, pa.int32()),
             pa.array(anchor, pa.int64()), pa.array(unsure, pa.bool_())], names=["doc", "start", "end", "anchor", "open"])

    # An anchor's pieces are few against all pieces, even if a third of the documents hold it.
    return (pieces.repartition("anchor").sortWithinPartitions("anchor", "content", "doc", "start")
            .mapInArrow(run, _RANGE + ", anchor long, open boolean"))


def sort_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """The ranges of ``pieces`` (``anchor``, ``doc``, ``start``, ``bytes``) that repeat ``length`` bytes of an earlier
    one, from a suffix array of each shard of anchors."""
    def run(batches):
        held, size = [], 0
        for batch in batches:
            for part in byte_slices(batch, 3):
                held.append(part)
                size += part.get_total_buffer_size()
                anchors = np.asarray(part.column(0))
                cut = np.searchsorted(anchors, anchors[-1])  # the last anchor may go on
                if size > SHARD_BYTES and cut:
                    yield repeated(pa.Table.from_batches([*held[:-1], part.slice(0, cut)]), length)
                    held, size = [part.slice(cut)], 0
        if held:
            yield repeated(pa.Table.from_batches(held), length)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, _RANGE)


def repeated(pieces: pa.Table, length: int) -> pa.RecordBatch:
    """The repeated ranges among the pieces of one shard."""
    data, offsets = text_bytes(pieces.column("bytes").combine_chunks())
    doc, start = np.asarray(pieces.column("doc")), np.asarray(pieces.column("start")).astype(np.int64)
    order = suffix_array(data, length)
    piece = np.searchsorted(offsets, order, side="right") - 1
    inside = order + length <= offsets[piece + 1]
    order, piece = order[inside], piece[inside]
    # Neighbours in the array that share their first bytes are found by hash, then compared byte by byte.
    power, inverse = powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODE[data] * power, out=total[1:])
    hashes = (total[order + length] - total[order]) * inverse[order]
    near = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    strings = np.lib.stride_tricks.sliding_window_view(data, length) if len(data) >= length else data
    equal = np.zeros(len(order), bool)
    for a in range(0, len(near), 1 << 16):
        k = near[a:a + (1 << 16)]
        equal[k] = (strings[order[k]] == strings[order[k - 1]]).all(axis=1)
    group = np.cumsum(~equal)
    doc, at = doc[piece], start[piece] + order - offsets[piece]
    by_age = np.lexsort((at, doc, group))
    group, doc, at = group[by_age], doc[by_age], at[by_age]
    later = np.r_[False, group[1:] == group[:-1]] if len(group) else np.zeros(0, bool)
    doc, at = doc[later], at[later]
    by_place = np.lexsort((at, doc))
    doc, at = doc[by_place], at[by_place]
    begins = np.flatnonzero(np.r_[True, (np.diff(doc) != 0) | (np.diff(at) > length)]) if len(doc) else np.zeros(0, np.int64)
    stops = np.r_[begins[1:] - 1, len(doc) - 1] if len(doc) else begins
    return pa.RecordBatch.from_arrays([pa.array(doc[begins], pa.int64()), pa.array(at[begins], pa.int32()),
                                       pa.array(at[stops] + length, pa.int32())], names=["doc", "start", "end"])


def remove_repeats(docs: DataFrame, text: str = "text", row_id: str = "doc_id", length: int = 100) -> DataFrame:
    """``docs`` with what stays of each text when every byte goes that lies in ``length`` bytes found earlier too.

    Earlier means in a row with a smaller id, or further ahead in the same
    text; overlaps count.  All strings are judged on the texts as given.  New
    columns: ``n_bytes`` before, ``n_removed``, ``n_spans`` removed, and ``kept``,
    the remaining UTF-8 bytes.  NULL texts are empty.  Rows without an id come
    last; rows that share an id are ordered by their text.
    """
    ids = docs.select(F.col(f"`{row_id}`").alias("id"))
    if ids.groupBy("id").count().where("count > 1 OR id IS NULL").isEmpty() and dict(ids.dtypes)["id"] in ("int", "bigint"):
        rows = docs.withColumn("_doc", F.col(f"`{row_id}`").cast("long"))
    else:  # number the rows in their order
        order = [F.col(f"`{row_id}`").asc_nulls_last(), F.col(f"`{text}`")]
        tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = stage(docs.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
                     .withColumn("_doc", F.monotonically_increasing_id()), "ordered-rows")
    texts = rows.select("_doc", F.col(f"`{text}`").alias("text"))
    found = stage(compare_pieces(cut_pieces(texts, length)), "piece-ranges")
    unsure = found.where("open").groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "end")).alias("pieces"))
    pieces = texts.join(unsure, F.col("_doc") == F.col("doc")).select("doc", "text", "pieces")
    ranges = found.where("NOT open").select("doc", "start", "end").unionByName(
        sort_pieces(cut_bytes(pieces), length))
    ranges = ranges.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("_ranges"))
    return cut_ranges(rows.join(ranges, F.col("_doc") == F.col("doc"), "left").drop("doc", "_doc"), text)


def cut_bytes(pieces: DataFrame) -> DataFrame:
    """One row with its ``bytes`` for each listed piece of a text."""
    def run(batches):
        for batch in batches:
            for part in byte_slices(batch, 1):
                out = []
                for doc, text, own in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    data = text.encode()
                    out += [(p["anchor"], doc, p["start"], data[p["start"]:p["end"]]) for p in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.binary()),
                                                    strict=True)], names=["anchor", "doc", "start", "bytes"])

    return pieces.mapInArrow(run, "anchor long, doc long, start int, bytes binary")


def cut_ranges(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` without the bytes of each text that lie in one of its ``_ranges``."""
    names = ["n_bytes", "n_removed", "n_spans", "kept"]
    kept = [c for c in docs.columns if c not in names and c != "_ranges"]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("_text"), "_ranges")
    schema = docs.select(*[F.col(f"`{c}`") for c in kept]).schema
    for name, kind in zip(names, ("long", "long", "long", "binary"), strict=True):
        schema = schema.add(name, kind)

    def run(batches):
        for batch in batches:
            for part in byte_slices(batch, len(kept)):
                out = []
                for t, ranges in zip(part.column(len(kept)).to_pylist(), part.column(len(kept) + 1).to_pylist(), strict=True):
                    data, rest, spans, until = (t or "").encode(), [], 0, 0
                    for a, b in sorted((r["start"], r["end"]) for r in ranges or ()):
                        if a > until or not spans:
                            rest.append(data[until:a])
                            spans += 1
                        until = max(until, b)
                    rest = b"".join([*rest, data[until:]])
                    out.append((len(data), len(data) - len(rest), spans, rest))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[: len(kept)], *[pa.array(c, t) for c, t in zip(
                        zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]],
                    names=[*kept, *names])

    return source.mapInArrow(run, schema)
