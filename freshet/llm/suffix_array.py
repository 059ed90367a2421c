"""Suffix arrays by induced sorting, a whole bucket at a time, with buckets that can spill to disk."""

from __future__ import annotations

import tempfile

import numpy as np

# Entries that the queues of one sort keep in memory; more go to a temporary file of the task.
MEMORY_ENTRIES = 1 << 25


class BucketQueue:
    """A priority queue of suffixes for induced sorting, ordered by first byte, then by arrival.

    Induction visits suffixes in their final order, so the ones it adds to a
    bucket arrive sorted and no comparison is needed.  Batches beyond
    ``MEMORY_ENTRIES`` wait on disk.
    """

    def __init__(self):
        self.batches: list[list] = [[] for _ in range(257)]
        self.held, self.file = 0, None

    def push(self, keys: np.ndarray, suffixes: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        cuts = np.flatnonzero(np.diff(keys)) + 1
        for key, batch in zip(keys[np.r_[0, cuts]] if len(keys) else (), np.split(suffixes, cuts), strict=False):
            if self.held + len(batch) > MEMORY_ENTRIES:
                self.file = self.file or tempfile.TemporaryFile()
                at = self.file.seek(0, 2)
                self.file.write(batch.tobytes())
                batch = (at, len(batch))
            else:
                self.held += len(batch)
            self.batches[key].append(batch)

    def pop(self, key: int) -> np.ndarray:
        """All suffixes that wait in a bucket, first come first."""
        out = []
        for batch in self.batches[key]:
            if isinstance(batch, tuple):
                self.file.seek(batch[0])
                batch = np.frombuffer(self.file.read(8 * batch[1]), np.int64)
            else:
                self.held -= len(batch)
            out.append(batch)
        self.batches[key] = []
        return np.concatenate(out) if out else np.zeros(0, np.int64)


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """The starts of all suffixes of ``text`` (bytes) in their order.

    With a ``depth``, suffixes that agree in their first ``depth`` bytes may
    come in any order among themselves, which saves comparing long repeats.

    Suffixes smaller than their successor are of type S, the others of type L.
    The S suffixes that follow an L suffix split the text into blocks.  Ranks of
    equal blocks make a shorter text, whose suffixes are sorted first.  From
    them the L suffixes are induced bucket by bucket upwards, and from those
    all S suffixes downwards.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    keys = np.append(text.astype(np.int16) + 1, 0)  # an end mark smaller than any byte
    step = np.diff(keys)
    change = np.flatnonzero(step)  # a run of one byte has the type of its last place
    small = np.append(step[change[np.searchsorted(change, np.arange(n))]] > 0, True)
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    seeds = seeds[sort_blocks(keys, seeds, depth or n)]

    def induce(start: np.ndarray, wanted: bool) -> list[np.ndarray]:
        queue, up = BucketQueue(), not wanted
        waiting = BucketQueue()
        waiting.push(keys[start], start)
        found = []
        for key in range(257) if up else range(256, -1, -1):
            own = []
            for source in (queue, waiting):
                while len(now := source.pop(key)):
                    if source is queue:
                        own.append(now)
                    before = now[now > 0] - 1
                    before = before[small[before] == wanted]
                    queue.push(keys[before], before)
                    if source is waiting:
                        break
            found.append(np.concatenate(own) if own else np.zeros(0, np.int64))
        return found

    large = induce(seeds, wanted=False)
    # Downwards everything runs in reverse: the largest suffixes come first.
    less = induce(np.concatenate(large)[::-1], wanted=True)
    return np.concatenate([part for key in range(1, 257) for part in (large[key], less[256 - key][::-1])])


def sort_blocks(keys: np.ndarray, seeds: np.ndarray, depth: int) -> np.ndarray:
    """The order of the suffixes at ``seeds``, from ranks of their blocks that double in reach until all differ."""
    size = np.append(np.diff(seeds), 1)
    packed = np.zeros(len(seeds), np.int64)
    rank = None
    for at in range(0, min(int(size.max()), depth) + 1, 6):
        packed[:] = 0
        for k in range(at, at + 6):
            inside = k <= size
            # A block that ends where another goes on is the larger one: it ends in a rise, the other falls there.
            packed = packed * 512 + np.where(inside, keys[np.minimum(seeds + k, len(keys) - 1)], 511)
        rank = dense_rank(packed) if rank is None else dense_rank(rank * (len(seeds) + 1) + dense_rank(packed))
    reach = 1
    while rank.max() + 1 < len(seeds) and 2 * reach <= depth:  # a block has two bytes at least
        later = np.zeros_like(rank)
        later[:-reach] = rank[reach:] + 1
        rank = dense_rank(rank * (len(seeds) + 1) + later)
        reach *= 2
    return np.argsort(rank, kind="stable")


def dense_rank(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    rank = np.empty(len(values), np.int64)
    rank[order] = np.cumsum(np.r_[0, np.diff(values[order]) != 0])
    return rank
