import hashlib
import math
import os

import numpy as np
import pytest

from ledgerlake.llm.vector_codes import assign, compress, compress_embeddings, grow_tree


def plain_codes(rows):
    """Codes and codebooks by comparing every part with every entry."""
    rows = sorted(rows)
    x = np.array([[math.floor(1024 * float(c)) for c in v] for _, v, _ in rows], np.int64)
    width = x.shape[1] // 4
    codes, error, books = [], np.zeros(len(x), np.int64), []
    for part in range(4):
        p = x[:, part * width:(part + 1) * width]
        book = p[:256].copy()

        def squares():
            return ((p[:, None] - book[None]) ** 2).sum(axis=2)

        for _ in range(4):
            near = squares().argmin(axis=1)
            for e in range(len(book)):
                if (near == e).any():
                    book[e] = p[near == e].sum(axis=0) // (near == e).sum()
        codes.append(squares().argmin(axis=1))
        error += squares().min(axis=1)
        books.append(book)
    total = {}
    for (_, _, label), e in zip(rows, error):
        total[label] = total.get(label, 0) + int(e)
    digest = hashlib.sha256(",".join(str(c) for b in books for c in b.ravel()).encode()).hexdigest()
    return sorted((i, "".join(f"{c[n]:02x}" for c in codes), int(error[n]), total[label], digest) for n, (i, _, label) in enumerate(rows))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_comparing_every_entry(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    rows = [r for r in rows if r[1] is not None and all(c is not None and math.isfinite(c) for c in r[1])]
    assert sorted(map(tuple, compress_embeddings(spark, tables).collect())) == plain_codes(rows)


@pytest.mark.parametrize("spread", [0, 3, 4000])
def test_a_tree_covers_its_points_and_finds_the_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    points = rng.integers(-900, 900, (12, 5))[rng.integers(0, 12, 700)] + rng.integers(-spread, spread + 1, (700, 5))
    tree = grow_tree(points)
    for i in range(len(tree.start)):
        inside = tree.points[tree.start[i]:tree.end[i]]
        assert np.sqrt(((inside - tree.centre[i]) ** 2).sum(axis=1)).max() == tree.radius[i]
        below = range(tree.child[i], tree.child[i] + tree.children[i])
        if len(below):
            assert sum(tree.end[j] - tree.start[j] for j in below) == len(inside)
            apart = [np.sqrt(((tree.centre[j] - tree.centre[k]) ** 2).sum()) for j in below for k in below if j < k]
            assert all(tree.radius[j] <= tree.radius[i] / 2 for j in below) and min(apart, default=9e9) > tree.radius[i] / 2
    entries = np.vstack((points[:40], points[:3], rng.integers(-900, 900, (20, 5))))  # the same entry twice
    want = ((points[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)
    got = np.full(len(points), -1)
    for start, end, entry in zip(*assign(tree, entries)):
        assert (got[tree.place[start:end]] == -1).all()
        got[tree.place[start:end]] = entry
    assert (got == want).all()


def test_odd_vectors_and_clashing_names(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, 0.1, 0.2, 0.3], 1), (1, [0.5, -0.1, 0.2, 0.3], None), (3, None, 1), (4, [nan, 1.0, 1.0, 1.0], 1),
            (5, [None, 1.0, 1.0, 1.0], 1), (6, [inf, 1.0, 1.0, 1.0], None), (None, [1.0, 1.0, 1.0, 1.0], 1),
            (7, [0.001, -0.001, 0.0, 0.0], 1), (7, [0.001, -0.001, 0.0, 0.0], 1), (8, [], 1), (9, [1.0], 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = compress_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id if r.vec_id is not None else -1) for r in got) == [-1, 0, 1, 7, 7]
    assert {r.error for r in got} == {0} and len({r.code for r in got}) == 4
    table = spark.createDataFrame([(1, [1, 2, 3], "x", 5), (1, [1, 2, 3], None, 5), (2, [7, 7, 7], "y", 5)],
                                  "vec_id long, vector array<long>, code string, `a.b` int")
    found = compress(table, parts=2, entries=1).codes
    assert found.columns == ["vec_id", "a.b", "code", "error"]
    assert sorted(r.error for r in found.collect()) == [6, 6, 41]  # the entries end at 3, and at 3 and 4


def test_empty(spark):
    found = compress(spark.createDataFrame([], "vec_id long, vector array<long>"))
    assert found.codes.count() == 0 and found.codebooks == []
