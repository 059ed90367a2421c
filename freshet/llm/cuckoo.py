"""Cuckoo filters over 64-bit hashes, filled and read in vectorised batches."""

from __future__ import annotations

import numpy as np

from freshet.llm.arrow_text import mix

SLOTS = 4
MAX_LOAD = 0.85


class CuckooFilter:
    """A set of hashes kept as 16-bit fingerprints, each in one of two buckets; hashes can be removed again.

    A hash that was added is always found; another one is found by mistake
    with a probability of about 1 in 8000.
    """

    def __init__(self, capacity: int = 0, table: bytes | None = None):
        if table is None:
            buckets = 1 << max(4, int(np.ceil(np.log2(max(capacity, 1) / (SLOTS * MAX_LOAD)))))
            self.table = np.zeros((buckets, SLOTS), np.uint16)
        else:
            self.table = np.frombuffer(table, np.uint16).reshape(-1, SLOTS).copy()

    def room(self) -> int:
        """How many more hashes may be added."""
        return int(self.table.size * MAX_LOAD) - int(np.count_nonzero(self.table))

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = np.maximum(hashes >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        return marks, (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(marks.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        marks, first = self._places(hashes)
        return ((self.table[first] == marks[:, None]) | (self.table[self._other(marks, first)] == marks[:, None])).any(axis=1)

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes; there must be ``room`` for them.

        In each turn one waiting fingerprint per bucket takes a free slot, or
        the place of another one, which then waits for its other bucket.
        """
        marks, at = self._places(hashes)
        draw = np.random.default_rng(0)
        while len(marks):
            _, now = np.unique(at, return_index=True)
            later = np.ones(len(marks), bool)
            later[now] = False
            bucket, mark = at[now], marks[now]
            free = self.table[bucket] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), draw.integers(0, SLOTS, len(bucket)))
            moved = self.table[bucket, slot]
            self.table[bucket, slot] = mark
            out = moved != 0
            marks = np.concatenate([marks[later], moved[out]])
            at = np.concatenate([at[later], self._other(moved[out], bucket[out])])

    def remove(self, hashes: np.ndarray) -> None:
        """Take out hashes that were added before, one fingerprint for each."""
        marks, first = self._places(hashes)
        for mark, a, b in zip(marks, first, self._other(marks, first), strict=True):
            for bucket in (a, b):
                slots = np.flatnonzero(self.table[bucket] == mark)
                if len(slots):
                    self.table[bucket, slots[0]] = 0
                    break
