import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from freshet.llm import jobs, sharding


def test_permutation_and_its_inverse():
    for total in (1, 2, 3, 24, 1000, 4097):
        rows = np.arange(total)
        to = sharding.permute(rows, total, seed=5)
        assert sorted(to) == list(rows)
        assert (sharding.permute(to, total, seed=5, inverse=True) == rows).all()
    assert (sharding.permute(np.arange(1000), 1000) != sharding.permute(np.arange(1000), 1000, seed=1)).any()


def test_every_document_has_one_place(spark, tables, documents):
    got = jobs.shard_documents(spark, tables).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in documents)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(24)}
    assert all(v == list(range(len(v))) for v in slots.values())
    sizes = [len(v) for v in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    again = jobs.shard_documents(spark, tables).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in got} == {(r.doc_id, r.shard, r.slot) for r in again}


def test_repeated_and_missing_ids(spark):
    df = spark.createDataFrame([(None, "a", 7)] * 5 + [(1, None, 7)] * 4 + [(2, "b", 7)], "id int, text string, slot int")
    got = sharding.assign_shards(df, 3, [F.col("id"), F.col("text")]).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0), (1, 1), (1, 2), (2, 0), (2, 1), (2, 2)]
    assert sorted(r.row_number for r in got) == list(range(10))
    row = next(r for r in got if r.id == 2)
    assert sharding.row_at(row.shard, row.slot, 3, 10) == row.row_number == 9
    assert sharding.assign_shards(df.limit(0), 3, [F.col("id")]).count() == 0
