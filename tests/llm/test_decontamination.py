import hashlib
import re

import duckdb

from freshet.llm import decontamination, jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(texts, items, window=10):
    """Word count, hit words and item ids of each text, by comparing every window with every item's."""
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + window]), set()).add(item)
    out = []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if same := windows.get(tuple(w[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= same
        ids = sorted(str(f) for f in found if f is not None)
        out.append((len(w), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)))
    return out


def figures(rows):
    return [(r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows]


def test_leaks_of_every_document(spark, tables, documents):
    items = duckdb.sql(f"SELECT item_id, text FROM '{tables}/benchmark.parquet'").fetchall()
    documents.sort(key=lambda d: (d[0], d[1] or ""))
    want = by_hand([t for _, t, _ in documents], items)
    got = sorted(jobs.find_leaked_benchmark_items(spark, tables).collect(), key=lambda r: r.doc_id)
    assert sorted(zip([d[0] for d in documents], want)) == sorted(zip([r.doc_id for r in got], figures(got)))
    assert any(w[4] for w in want)


def test_odd_rows_and_large_benchmarks(spark):
    # Short texts made up for the test.
    texts = ["one two three four", "x One, TWO! y", None, "", "é è ê é è ê", "--", "three four three four five"]
    items = [(1, "one two"), (2, "Three four five"), (3, None), (4, ""), (None, "é è"), (5, "three four five"), (5, "one two")]
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], "id int, text string, n_hit string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for block_bytes in (1 << 20, 8):
        found = decontamination.find_benchmark_text(docs, benchmark, window=3, block_bytes=block_bytes)
        assert figures(found.orderBy("id").collect()) == by_hand(texts, items, 3)
        assert [r.items for r in found.orderBy("id").collect()][0] == ["1", "5"]
    clean = decontamination.remove_contaminated(docs, benchmark, window=3)
    assert clean.columns == docs.columns and {r.id for r in clean.collect()} == {2, 3, 5}
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == len(texts)
    assert decontamination.remove_contaminated(docs.limit(0), benchmark).count() == 0


def test_spans_and_clashing_columns(spark):
    # Texts made up for the test.
    docs = spark.createDataFrame([("x a b c d y a b c", "kept", 1, 2)], "text string, found string, row int, all_items int")
    benchmark = spark.createDataFrame([(1, "a b c"), (2, "b c d")], "item_id int, text string")
    got = decontamination.find_benchmark_text(docs, benchmark, window=3).collect()[0]
    assert (got.found, got.row, got.all_items, got.items) == ("kept", 1, 2, ["1", "2"])
    assert [tuple(s) for s in got.spans] == [(1, 5), (6, 9)] and got.n_hit == 7


def test_fifty_megabytes_of_items_are_one_block():
    assert decontamination.BLOCK_BYTES >= 50_000_000
    text = " ".join(f"w{i}" for i in range(400_000))
    index = decontamination.BenchmarkWindows.of(((str(k), text) for k in range(3)), 10)
    held = sum(a.nbytes for a in (index.words, index.starts, index.owner, *index.by_length[10]))
    assert held < 6 * 3 * len(text)
    hashes, at = index.by_length[10]
    (phrase, owners), = index.phrases(10, hashes[0]).items()
    assert phrase.decode() in text and owners == [0, 1, 2]
