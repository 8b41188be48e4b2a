import tracemalloc

import numpy as np
import pandas as pd
import pytest

from ledgerlake.llm.vector_search import block_top_k, nearest_vectors, top_k


def brute_force(queries, vectors, k):
    out = []
    for i, q in queries:
        scored = sorted((-int(np.dot(q, v)), j) for j, v in vectors if j != i and j is not None and len(v) == len(q))
        out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("width", [3, 64])
def test_equals_brute_force(spark, width):
    rng = np.random.default_rng(width)
    rows = [(i * 3, rng.integers(-40, 40, width).tolist()) for i in range(400)]
    rows += [(5000 + i, rows[7][1]) for i in range(30)] + [(9000, [0] * width), (9001, [1]), (9002, [2])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    queries = [r for r in rows if r[0] % 10 == 0 or r[0] > 8999]
    asked = table.where("vec_id % 10 = 0 or vec_id > 8999")
    got = sorted(map(tuple, top_k(asked, table, 5).collect()))
    assert got == brute_force(queries, rows, 5)


def test_memory_stays_bounded_when_all_vectors_score_alike():
    vectors = pd.DataFrame({"vec_id": range(8000), "vector": [np.arange(64)] * 8000})
    queries = pd.DataFrame({"vec_id": range(10_000, 10_130), "vector": [np.arange(64)] * 130})
    tracemalloc.start()
    try:
        found = block_top_k(queries, vectors, 5)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.groupby("query_id")["vec_id"].apply(list).tolist() == [[0, 1, 2, 3, 4]] * 130
    assert peak < 200 << 20, peak


def test_fewer_rows_than_k_and_odd_vectors(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, 0.1], 1), (50, [0.5, -0.1], 1), (3, None, 1), (4, [nan, 1.0], 1), (5, [None, 1.0], 1),
            (6, [inf, 1.0], None), (None, [1.0, 1.0], 1), (7, [0.001, -0.001], 1), (7, [0.001, -0.001], 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted(map(tuple, nearest_vectors(spark, str(tmp_path)).collect()))
    # 0.5, 0.1, -0.1 become 128, 25, -26; 0.001 and -0.001 become 0 and -1
    assert got == [(0, 1, 50, 128 * 128 - 25 * 26), (0, 2, 7, -25), (50, 1, 0, 128 * 128 - 25 * 26), (50, 2, 7, 26)]


def test_empty(spark):
    table = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_k(table, table).count() == 0
