import hashlib

import numpy as np
import pytest

from freshet.llm import jobs, suffix_dedup
from freshet.llm.suffix_array import suffix_array


def by_hand(texts, length=100):
    """Bytes, removed bytes, removed runs and the rest of each text, by looking up every string among earlier ones."""
    seen, out = set(), []
    for t in texts:
        data = (t or "").encode()
        gone = np.zeros(len(data) + 1, np.int64)
        for i in range(len(data) - length + 1):
            key = hash(data[i:i + length])
            if key in seen:
                gone[i] += 1
                gone[i + length] -= 1
            seen.add(key)
        gone = np.cumsum(gone)[:-1] > 0
        rest = np.frombuffer(data, np.uint8)[~gone].tobytes()
        out.append((len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), rest))
    return out


def test_repeats_of_every_document(spark, tables, documents):
    documents.sort(key=lambda d: d[0])
    want = [(i, n, r, s, hashlib.sha256(rest).hexdigest())
            for (i, _, _), (n, r, s, rest) in zip(documents, by_hand([t for _, t, _ in documents]), strict=True)]
    assert sorted(map(tuple, jobs.remove_repeated_passages(spark, tables).collect())) == want


def test_odd_texts_and_repeated_ids(spark):
    part = "".join(chr(97 + k * k % 23) for k in range(40))
    texts = [(1, part * 3), (2, None), (2, "x" + part[5:] + part), (3, ""), (4, "aaaaaaaaaaaaa"), (5, part[3:33]), (None, part),
             (None, part), (7, "é" * 40)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id int, text string, kept string")
    ordered = sorted(texts, key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
    got = suffix_dedup.remove_repeats(docs, length=40).collect()
    want = [(i, t, *row) for (i, t), row in zip(ordered, by_hand([t for _, t in ordered], 40), strict=True)]
    key = lambda r: (str(r[0]), str(r[1]), r[3])
    assert sorted(((r.doc_id, r.text, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=key) == sorted(want, key=key)
    assert suffix_dedup.remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("memory", [1 << 25, 50])
def test_suffix_array(monkeypatch, memory):
    monkeypatch.setattr("freshet.llm.suffix_array.MEMORY_ENTRIES", memory)
    draw = np.random.default_rng(0)
    for _ in range(300):
        text = draw.integers(0, draw.integers(1, 5), draw.integers(0, 200)).astype(np.uint8)
        data = text.tobytes()
        assert suffix_array(text).tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        starts = [data[i:i + 7] for i in suffix_array(text, 7)]
        assert starts == sorted(starts)
