import duckdb
import numpy as np

from freshet.llm import jobs, vector_search


def test_neighbours_against_brute_force(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rows = duckdb.sql(f"SELECT vec_id, embedding FROM '{tables}/embeddings.parquet' ORDER BY vec_id").fetchall()
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    got = {}
    for r in jobs.search_embeddings(spark, tables).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(got) == [i for i in ids if i % 20 == 0]
    hits = 0
    for q, found in got.items():
        scores = vectors @ vectors[np.searchsorted(ids, q)]
        scores[ids == q] = -np.inf
        assert [rank for rank, _, _ in found] == list(range(1, 21))
        assert found == sorted(found, key=lambda f: (-f[2], f[1]))
        assert all(abs(scores[np.searchsorted(ids, i)] - s) < 1e-6 for _, i, s in found)
        hits += sum(s >= np.sort(scores)[-20] - 1e-6 for _, _, s in found)
    assert hits >= 0.99 * 20 * len(got)


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0, 2]), (1, None), (2, [0.0, 0, 0]), (3, [nan, 1, 1]), (4, [inf, 1, 1]), (5, [None, 1.0, 1]), (6, []),
            (7, [1.0, 1]), (None, [1.0, 1, 1]), (9, [1.0, 0, 2]), (8, [1.0, 0, 2]), (10, [-3.0, 0, 0]), (10, [-3.0, 0, 0]), (11, [2.0, 9, 2])]
    df = spark.createDataFrame([(i, v and [x if x is None else float(x) for x in v], "x") for i, v in rows], "vec_id long, embedding array<float>, rank string")
    index, dims = vector_search.build_index(df)
    got = vector_search.search(index, dims, index.where("id = 0"), k=3).orderBy("rank").collect()
    assert [(r.rank, r.id, r.score) for r in got] == [(1, 11, 6.0), (2, 8, 5.0), (3, 9, 5.0)]
    assert vector_search.search(index, dims, index.where("id = 0"), k=9).count() == 4
    index, dims = vector_search.build_index(df.limit(0))
    assert vector_search.search(index, dims, index).count() == 0


def test_estimates_lie_within_their_bounds():
    draw = np.random.default_rng(2)
    vectors, queries = draw.normal(size=(3000, 60)).astype(np.float32), draw.normal(size=(20, 60)).astype(np.float32)
    turn = vector_search.rotation(60)
    codes, scale, spread = vector_search.encode(vectors, turn)
    error = vector_search.estimate(codes, scale, queries @ turn) - queries @ vectors.T
    assert codes.shape == (3000, 8)
    assert (np.abs(error) <= 3 * spread * np.linalg.norm(queries, axis=1)[:, None]).mean() > 0.99
    assert abs(error.mean()) < 0.1
