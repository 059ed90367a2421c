import hashlib
import re
from collections import defaultdict

import numpy as np

from freshet.llm import jobs, line_dedup
from freshet.llm.cuckoo import CuckooFilter
from freshet.llm.line_dedup import LineIndex

BLANKS = " \t\n\x0b\x0c\r"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))


def by_hand(texts: dict) -> dict:
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_lines_of_every_document(spark, tables, documents):
    want = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in by_hand({i: t for i, t, _ in documents}).items()}
    got = jobs.drop_repeated_lines(spark, tables).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in got} == want and len(got) == len(want)
    assert sum(d for _, d, _ in want.values()) > 100


def test_inserting_and_deleting_in_turns(spark):
    # Short texts made up for the test.
    texts = {1: "The same long line\nonly here, once", 2: "  the SAME long line\r\nshort\nsecond shared line", 3: None, 4: "",
             5: "second shared line\nsecond shared line\nthe same long line", 6: "éèéèéèéèéè\nÉèéèéèéèéè", 7: "éèéèéèéèéè\nshort"}
    frame = lambda ids: spark.createDataFrame([(i, texts[i], "x") for i in ids], "doc_id long, text string, n_lines string")

    def kept(index, ids):
        return {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in index.drop_repeated(frame(ids)).collect()}

    index = LineIndex.empty(spark).insert(frame([5, 3, 6])).insert(frame([2, 4])).insert(frame([1, 7]))
    assert kept(index, texts) == by_hand(texts)
    fewer = index.delete(frame([1, 6]))
    rest = {i: texts[i] for i in (2, 3, 4, 5, 7)}
    assert kept(fewer, rest) == by_hand(rest)
    assert kept(fewer.insert(frame([1, 6])), texts) == by_hand(texts)
    nameless = spark.createDataFrame([(None, "The same long line")] * 2, "doc_id long, text string")
    assert [r.n_dropped for r in index.insert(nameless).drop_repeated(nameless).collect()] == [0, 0]
    assert LineIndex.empty(spark).insert(frame([])).drop_repeated(frame([])).count() == 0


def test_shards_grow_with_the_keys(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 2)
    texts = {i: f"a long line {i // 2}\nanother long line {i}" for i in range(12)}
    frame = lambda ids: spark.createDataFrame([(i, texts[i]) for i in ids], "doc_id long, text string")
    small = LineIndex.empty(spark).insert(frame([1]))
    index = small.insert(frame([i for i in texts if i != 1])).delete(frame([0]))
    del texts[0]
    assert small.shards == 1 and index.shards > 8
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in index.drop_repeated(frame(texts)).collect()}
    assert got == by_hand(texts)


def test_line_that_a_filter_takes_for_another(spark):
    seen = {}
    for i in range(100_000):
        line = f"a long line {i}"
        mark = int.from_bytes(line_dedup.line_key(line.encode(), 10)[:8], "little")
        if (twin := seen.setdefault((mark >> 48, mark % 16), line)) != line:
            break
    frame = lambda i, text: spark.createDataFrame([(i, text)], "doc_id long, text string")
    index = LineIndex.empty(spark).insert(frame(1, twin)).insert(frame(2, line)).delete(frame(1, twin)).insert(frame(3, line))
    docs = frame(2, line).union(frame(3, line))
    assert {r.doc_id: r.n_dropped for r in index.drop_repeated(docs).collect()} == {2: 0, 3: 1}


def test_filter_finds_what_it_holds():
    hashes = np.random.default_rng(5).integers(0, 2**63, 60_000, dtype=np.uint64) * np.uint64(2)
    f = CuckooFilter(40_000)
    f.add(hashes[:20_000])
    f.add(hashes[20_000:40_000])
    assert f.contains(hashes[:40_000]).all() and f.contains(hashes[40_000:]).mean() < 0.002
    f = CuckooFilter(table=f.to_bytes())
    f.remove(hashes[:20_000])
    assert f.contains(hashes[20_000:40_000]).all() and f.contains(hashes[:20_000]).mean() < 0.002
