from collections import Counter

import duckdb

import corpus_pipeline
from freshet.sources.tables import read_table
from tests.llm.test_decontamination import by_hand
from tests.llm.test_near_dedup import classes_by_hand


def test_each_stage_takes_effect(spark, tables):
    docs = read_table(spark, tables, "documents")
    columns, kept = docs.columns, []
    for name, step in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stage(step(spark, docs, tables), name)
        assert docs.columns[:len(columns)] == columns
        kept.append([(r.doc_id, r.text) for r in docs.collect()])
    clean, single, free, mixed, placed = kept
    toxic = {i for i, in duckdb.sql(f"SELECT doc_id FROM '{tables}/labels.parquet' WHERE toxic = 1").fetchall()}
    assert len(toxic & {i for i, _ in clean}) < 0.4 * len(toxic) and len(clean) > 850
    roots = classes_by_hand(dict(clean))
    assert Counter(roots[i] for i, _ in single) == Counter(set(roots.values()))
    items = duckdb.sql(f"SELECT item_id, text FROM '{tables}/benchmark.parquet'").fetchall()
    leaks = by_hand([t for _, t in single], items)
    assert sorted(i for i, _ in free) == sorted(i for (i, _), leak in zip(single, leaks) if not leak[4])
    assert set(mixed) <= set(free) and max(Counter(mixed).values()) == 2
    assert Counter(placed) == Counter(mixed)
    sizes = Counter(r.shard for r in docs.collect())
    assert len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.doc_id, r.shard, r.slot) for r in corpus_pipeline.run(spark, tables).collect()} == {
        (r.doc_id, r.shard, r.slot) for r in docs.collect()}
