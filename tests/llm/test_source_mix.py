import re
from collections import defaultdict

from freshet.llm import jobs, source_mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def targets_by_hand(sizes: dict, weights=(5, 2, 1), share=1.5, most=2.0) -> dict:
    """Share out by weight, cap, share the excess among the rest, until nothing is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, fixed = share * sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in fixed]
        given = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if given[s] > most * sizes[s]]
        if not over:
            return fixed | given
        for s in over:
            fixed[s] = most * sizes[s]
            left -= fixed[s]


def test_words_taken_meet_the_targets(spark, tables, documents):
    got = jobs.mix_document_sources(spark, tables).collect()
    assert sorted((r.doc_id, r["size"]) for r in got) == sorted((i, len(WORD.findall(t or ""))) for i, t, _ in documents)
    sizes, taken, of = defaultdict(int), defaultdict(int), {i: s for i, _, s in documents}
    for r in got:
        sizes[of[r.doc_id]] += r["size"]
        taken[of[r.doc_id]] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    want = targets_by_hand(sizes)
    for r in got:
        assert r.source_size == sizes[of[r.doc_id]] and abs(r.target - want[of[r.doc_id]]) < 1e-6 * (1 + r.target)
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    assert sorted(got) == sorted(jobs.mix_document_sources(spark, tables).collect())


def test_mixed_rows_and_odd_input(spark):
    rows = [(i, "w " * (i % 7), "a" if i < 60 else None, i, "x") for i in range(100)] + [(1, None, "b", 0, "x")] * 3
    df = spark.createDataFrame(rows, "doc_id int, text string, source string, size int, taken string")
    got = source_mix.mix_documents(df)
    assert got.columns == df.columns
    words = defaultdict(int)
    for r in got.collect():
        words[r.source] += len(WORD.findall(r.text or ""))
    total = sum(i % 7 for i in range(100))
    want = targets_by_hand({"a": sum(i % 7 for i in range(60)), "b": 0, None: sum(i % 7 for i in range(60, 100))})
    assert abs(sum(want.values()) - 1.5 * total) < 1e-6
    assert all(abs(words[s] - want[s]) <= 6 for s in want)
    assert source_mix.mix_documents(df.limit(0)).count() == 0
