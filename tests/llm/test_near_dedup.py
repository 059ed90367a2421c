import random
import re
from collections import Counter

import numpy as np
import pytest

from freshet.llm import jobs, near_dedup

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, size=5):
    w = WORD.findall((text or "").lower())
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def classes_by_hand(texts: dict) -> dict:
    """The smallest id linked to each id, by comparing all pairs of texts that share a run of words."""
    sets = {i: runs(t) for i, t in texts.items()}
    holders, shared, root = {}, Counter(), {i: i for i in texts}
    for i, s in sets.items():
        for r in s:
            holders.setdefault(r, []).append(i)
    for ids in holders.values():
        shared.update((a, b) for k, a in enumerate(ids) for b in ids[k + 1:])

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (a, b), n in shared.items():
        if n >= 0.8 * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: find(i) for i in texts}


def test_classes_of_every_document(spark, tables, documents):
    got = jobs.group_near_duplicates(spark, tables).collect()
    want = classes_by_hand({i: t for i, t, _ in documents})
    assert {r.doc_id: r.class_id for r in got} == want and len(got) == len(want)
    size = Counter(want.values())
    assert all(r.class_size == size[r.class_id] for r in got) and max(size.values()) > 1


def test_large_group_and_odd_rows(spark):
    draw = random.Random(3)
    base = [f"w{k}" for k in range(300)]
    edited = []
    for _ in range(60):
        w = list(base)
        w[draw.randrange(300)] = w[draw.randrange(300)] = "changed"
        edited.append(" ".join(w))
    texts = [None, None, "", "?!", "?!", "two words", "Two words", *edited, " ".join(base)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "two words", "x"), (5, "two words", "x")],
                                 "doc_id int, text string, key string")
    kept = near_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 7]
    assert near_dedup.keep_one_of_each(docs.limit(0)).count() == 0


def test_close_pairs_among_pages_of_one_template(spark):
    draw = random.Random(8)
    template = [f"t{k}" for k in range(176)]
    pages = {i: template + [f"p{i}x{k}" for k in range(24)] for i in range(600)}
    for i in range(0, 600, 60):
        pages[i + 1] = template + pages[i][176:180] + pages[i + 1][180:]
    ids = list(pages)
    draw.shuffle(ids)
    texts = {i: " ".join(pages[i]) for i in ids}
    want = classes_by_hand(texts)
    assert len(set(want.values())) == 590
    got = near_dedup.near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in got.collect()} == want


@pytest.mark.parametrize("weighted", [False, True])
def test_signatures_agree_as_often_as_the_sets_are_similar(weighted):
    draw = np.random.default_rng(1)
    names = draw.integers(0, 2**63, 90, dtype=np.uint64)
    a, b = np.zeros(90), np.zeros(90)
    a[:60], b[20:] = (draw.uniform(0.2, 4, 60), draw.uniform(0.2, 4, 70)) if weighted else (1, 1)
    sides = [near_dedup.dart_signatures(names[w > 0], np.zeros((w > 0).sum(), int), 1, 4000, w[w > 0]) for w in (a, b)]
    assert (sides[0] != 0).all()
    assert abs((sides[0] == sides[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03
