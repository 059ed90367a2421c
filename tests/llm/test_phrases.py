import re
from collections import Counter

import duckdb

from freshet.llm import jobs, phrases


def collocations_by_hand(rows, least=30, most=2000):
    """Rows (text, lang) as (lang, rank, phrase, a, l, r, n, score)."""
    counts = {}
    for text, lang in rows:
        of = counts.setdefault("und" if lang is None else lang, Counter())
        small = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\n-\r]", small):
            words = re.findall(r"[^ \t]+", piece)
            of.update(tuple(words[i:i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in frequent.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                inside[part] = max(inside[part], a)
        found = []
        for p, a in frequent.items():
            if 100 * inside[p] < 80 * a:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            yield lang, rank, phrase.decode(), -a, l, r, n, -score


def test_collocations_of_all_documents(spark, tables):
    rows = duckdb.sql(f"SELECT text, lang FROM '{tables}/documents.parquet'").fetchall()
    got = [tuple(r) for r in jobs.mine_collocations(spark, tables).collect()]
    assert got and sorted(got) == sorted(collocations_by_hand(rows))


def test_odd_texts_and_small_limits(spark, monkeypatch):
    # Small limits make tasks pass their counters on early.
    monkeypatch.setattr(phrases, "TASK_ENTRIES", 8)
    rows = [("New York City. new york city", "en"), ("new\tYORK  city", None), ("New York\ncity", "und"), (None, "en"), ("", None),
            ("a b a b a b a b", "en"), ("É é É é", "fr"), ("!?.,", "fr"), ("x " * 5000, "en"), ("new york", "en")] * 2
    docs = spark.createDataFrame([(t, l, 1) for t, l in rows], "body string, lang string, hash int")
    got = [tuple(r) for r in phrases.top_collocations(docs, "body", least=2, most=5).collect()]
    assert sorted(got) == sorted(collocations_by_hand(rows, 2, 5))
    assert phrases.top_collocations(docs.limit(0), "body").count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    big = 2**61
    table = spark.createDataFrame([("en", ["a"], big), ("en", ["b"], big - 2), ("en", ["a", "b"], big - 3)],
                                  "lang string, words array<string>, f long")
    assert [r.score for r in phrases.score_phrases(table).collect()] == [2000000 * (big - 3) // (2 * big - 2)]
