"""Whole-text functions over Arrow batches: byte-balanced slices, word positions and word hashes.

Words are runs of ASCII digits, ASCII letters (lower-cased) and non-ASCII
characters.  They are found on the UTF-8 bytes of a whole slice of documents
at once, so the cost is a few vectorised passes per byte, not a loop per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Text bytes handled at once; only a single longer text makes a larger slice.
SLICE_BYTES = 1 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[97:123] = _IS_WORD[128:] = True
_BASE = 0x9E3779B97F4A7C15
BYTE_CODE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def add_text_columns(df: DataFrame, text: str, fields: T.StructType,
                     start: Callable[[], Callable[[pa.Array], list]], keep_text: bool = True) -> DataFrame:
    """``df`` with ``fields`` computed from the column ``text``, slice by slice.

    ``start`` runs once per task and returns a function from an Arrow array of
    texts (NULL read as empty) to one column per field.  Columns of ``df`` that
    carry a new field's name are replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in new and c != text]
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias(text))
    out = T.StructType([*source.schema.fields[: None if keep_text else -1], *fields.fields])
    made = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in byte_slices(batch, len(kept)):
                texts = part.column(len(kept)).fill_null("")
                columns = [pa.array(v, f.type) if not isinstance(v, pa.Array) else v.cast(f.type)
                           for v, f in zip(work(texts), made, strict=True)]
                old = part.columns if keep_text else part.columns[:-1]
                names = part.schema.names if keep_text else part.schema.names[:-1]
                yield pa.RecordBatch.from_arrays([*old, *columns], names=[*names, *made.names])

    return source.mapInArrow(run, out)


def byte_slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` whose texts add up to about ``limit`` bytes."""
    if not batch.num_rows:
        return
    size = np.asarray(pc.binary_length(batch.column(column)).fill_null(0)).astype(np.int64)
    group = (np.cumsum(size) - size) // limit
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for a, b in zip(edges, edges[1:], strict=False):
        yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (one more for the end)."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


class Words:
    """The words of a slice of texts: byte range, 64-bit hash and text number of each.

    ``first[i]`` is the number of the first word of text ``i``; the last entry
    is the number of all words.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        self.data = _FOLD[data]
        inside = _IS_WORD[self.data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        before[edges], after[edges - 1] = False, False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.hashes = self._hashes()

    def _hashes(self) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        power, inverse = powers(len(self.data))
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(BYTE_CODE[self.data] * power, out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * inverse[self.starts])

    def windows(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length up to ``longest``: the hash of the words from each position on, and whether
        they lie in one text."""
        rolled = np.zeros(len(self.hashes), np.uint64)
        for length in range(1, longest + 1):
            n = len(self.hashes) - length + 1
            if n <= 0:
                return
            rolled = rolled[:n] * np.uint64(_BASE) + self.hashes[length - 1:]
            yield length, rolled, self.text[:n] == self.text[length - 1:]

    def phrase(self, start: int, length: int) -> bytes:
        """The lower-cased words from ``start`` on, joined by blanks."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[start:start + length],
                                                                  self.ends[start:start + length], strict=True))


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept for the longest slice so far."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, SLICE_BYTES + SLICE_BYTES // 4), base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return [p[:n] for p in _POWERS]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
