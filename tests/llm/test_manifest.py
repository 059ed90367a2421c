import zlib
from hashlib import sha256

import duckdb
import pytest

from freshet.llm import jobs, manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes):
    """The root over ``nodes``, and for each of them the digests left and right of its path, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            first = k - k % 16
            paths[i].append((nodes[first:k], nodes[k + 1:first + 16]))
            at[i] = k // 16
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def manifest_by_hand(rows):
    """Rows (doc_id, source, lang, n_chars, text) as (doc_id, leaf, subroot, root, proof, folded, verified)."""
    groups = {}
    for row in sorted(rows, key=lambda r: ((r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf_of(r) for r in groups[s]]) for s in names}
    root, tops = climb([trees[s][0] for s in names])
    small = {c: c + 32 for c in range(65, 91)}
    for s, top in zip(names, tops, strict=True):
        for row, path in zip(groups[s], trees[s][1], strict=True):
            text = row[4]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = text.translate(small)
            node = leaf_of([*row[:4], text])
            for before, after in path + top:
                node = digest(*before, node, *after)
            siblings = [d for before, after in path + top for d in before + after]
            yield row[0], leaf_of(row), trees[s][0], root, digest(*siblings), node, node == root


def test_every_document_proved_and_alterations_found(spark, tables):
    rows = duckdb.sql(f"SELECT doc_id, source, lang, n_chars, text FROM '{tables}/documents.parquet'").fetchall()
    got = [tuple(r) for r in jobs.verify_document_manifest(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(manifest_by_hand(rows), key=str)
    assert {r[6] for r in got} == {True, False}


@pytest.mark.parametrize("sizes", [[], [1], [16], [17, 1], [1] * 18, [300, 16, 1, 33]])
def test_trees_of_many_shapes(spark, tmp_path, sizes):
    # Texts made up for the test: missing, empty and repeated ones among others.
    texts = [None, "", "Aa", "Ünï A", "x" * 100]
    rows = [(i, None if g == 0 else f"s{g}", None, i % 3 or None, texts[i % 5])
            for g, n in enumerate(sizes) for i in range(g, g + n)]
    rows += rows[:2]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = [tuple(r) for r in jobs.verify_document_manifest(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(manifest_by_hand(rows) if rows else [], key=str)


def test_columns_of_the_rows_stay(spark):
    rows = spark.createDataFrame([(1, "a", "d1", 5), (2, "a", "d2", 6)], "id int, kind string, digest string, root int")
    built = manifest.Manifest.build(rows, "kind", ["id"])
    assert built.rows.columns == ["id", "kind", "digest", "root", "subroot", "proof"]
    assert [(r.id, r.root) for r in built.rows.orderBy("id").collect()] == [(1, 5), (2, 6)]
    assert built.root == digest("d1", "d2")
