"""Exact top-k search by inner product, with segment statistics at several resolutions.

A vector is cut into segments, and each is summed up by its mean m and
deviation s. For two vectors of n components a segment,

    distance² >= sum of n * ((m1 - m2)² + (s1 - s2)²)

and as distance² = |q|² + |x|² - 2 q·x, the inner product is at most the sum
of n * (m1 * m2 + s1 * s2). Few wide segments rule out most candidates, more
and narrower ones most of the rest, and the survivors are scored exactly.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.sources.tables import materialize, table_path

TOP = 5
SEGMENTS = (8, 32)
QUERY_BLOCK = 16_384
VECTOR_BLOCK = 8_192
CHUNK_PAIRS = 1 << 19
CHUNK_CELLS = 1 << 20  # components gathered at a time to score pairs
FOUND = "query_id long, vec_id long, score long"


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that their product bounds the inner product."""
    starts = np.unique(np.linspace(0, vectors.shape[1], segments, endpoint=False).astype(int))
    sizes = np.diff(np.append(starts, vectors.shape[1]))
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    squares = np.add.reduceat((vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1)
    return np.hstack((means * np.sqrt(sizes), np.sqrt(squares)))


def _best(found: list[pd.DataFrame], k: int) -> pd.DataFrame:
    best = pd.concat(found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return best.groupby("query_id").head(k)


def block_top_k(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best vectors of one block for each query of another, ties to the smaller id.

    Queries are done a few at a time, and only the k best of each are kept, so
    that memory is bounded however many vectors score alike.
    """
    found = []
    if len(queries) and len(vectors):
        exact = [np.stack(f["vector"]).astype(np.int64) for f in (queries, vectors)]
        ids = [f["vec_id"].to_numpy() for f in (queries, vectors)]
        plain = [e.astype(np.float64) for e in exact]
        coarse, fine = ([segment_statistics(p, s) for p in plain] for s in SEGMENTS)
        longest = np.linalg.norm(plain[1], axis=1).max()
        step = max(1, CHUNK_PAIRS // len(vectors))
        pairs = max(1, CHUNK_CELLS // max(exact[0].shape[1], fine[0].shape[1]))
        for low in range(0, len(queries), step):
            rows = slice(low, low + step)
            slack = 1 + 1e-9 * longest * np.linalg.norm(plain[0][rows], axis=1)  # rounding of the bounds
            most = coarse[0][rows] @ coarse[1].T + slack[:, None]
            most[ids[0][rows, None] == ids[1]] = -np.inf
            first = np.argpartition(-most, min(k, len(vectors)) - 1, axis=1)[:, :k]
            scores = np.einsum("qd,qkd->qk", exact[0][rows], exact[1][first]).astype(np.float64)
            scores[np.isneginf(np.take_along_axis(most, first, axis=1))] = -np.inf
            reach = scores.min(axis=1) if first.shape[1] == k else np.full(len(first), -np.inf)
            q, x = np.nonzero((most >= reach[:, None]) & ~np.isneginf(most))
            reached = []
            for at in range(0, len(q), pairs):
                a, b = q[at:at + pairs], x[at:at + pairs]
                near = np.einsum("pd,pd->p", fine[0][a + low], fine[1][b]) + slack[a] >= reach[a]
                a, b = a[near], b[near]
                score = np.einsum("pd,pd->p", exact[0][a + low], exact[1][b])
                good = score >= reach[a]
                reached.append(pd.DataFrame({
                    "query_id": ids[0][a[good] + low], "vec_id": ids[1][b[good]], "score": score[good]
                }))
            if reached:
                found.append(_best(reached, k))
    if not found:
        return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})
    return _best(found, k)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have (vec_id, vector), a vector being an array of integers.
    Returns (query_id, rank, vec_id, score), ties to the smaller vec_id. A
    query never finds rows of its own id, nor vectors of another length.
    Blocks of queries meet blocks of vectors, so no task holds more than one
    of each. Rows of equal id and vector count once.
    """
    sides = []
    for side, size in ((queries, QUERY_BLOCK), (vectors, VECTOR_BLOCK)):
        side = side.where("vec_id is not null").select(F.col("vec_id").cast("long"), "vector").distinct()
        side = materialize(side.withColumn("width", F.size("vector")).where("width > 0"), "vectors")
        sides.append((side, -(-side.count() // size) or 1))
    (asked, q_blocks), (known, v_blocks) = sides
    q, v = (F.pmod(F.xxhash64("vec_id"), F.lit(n)) for n in (q_blocks, v_blocks))
    asked = asked.withColumn("q", q).withColumn("v", F.explode(F.sequence(F.lit(0), F.lit(v_blocks - 1))))
    known = known.withColumn("v", v).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))))
    keys = ["width", F.col("q").cast("long"), F.col("v").cast("long")]
    met = asked.groupBy(*keys).cogroup(known.groupBy(*keys)).applyInPandas(partial(block_top_k, k=k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches of every 50th embedding, scored in steps of 1/256.

    Vectors that are null or hold null or non-finite components take no part.
    """
    rows = spark.read.parquet(table_path(tables_dir, "embeddings"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.coalesce(finite, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long")).alias("vector")
    )
    return top_k(usable.where("vec_id % 50 = 0"), usable)
