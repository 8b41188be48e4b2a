"""Compress vectors to short codes by k-means on their parts.

A vector is cut into consecutive parts, and each part is replaced by the number
of its nearest entry in that part's codebook. Lloyd's rounds improve the entries:
assign every part to the nearest, then move each entry to the mean of its parts.

Rounds do not compare every part with every entry. Blocks of vectors are stored
once as cover trees: a node has a centre and a radius, its children lie within
half that radius and more than that apart. If one entry is nearer to a node's
centre than all others by more than twice the radius, it is the nearest for the
whole subtree, whose sum is the difference of two cumulative sums. Only nodes
without such an entry are opened, and only the last of them compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.fx import bounded_broadcast
from ledgerlake.sources.tables import materialize, table_path

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
BLOCK = 2_048
LEAF = 4
SLACK = 1e-6  # above the rounding of any distance compared


class Tree(NamedTuple):
    """Cover tree over the rows of ``points``, which are ordered so that a subtree is one span."""

    points: np.ndarray
    place: np.ndarray  # of each point in the block
    start: np.ndarray
    end: np.ndarray
    centre: np.ndarray  # (node, component)
    radius: np.ndarray
    child: np.ndarray  # a node's children are nodes child[i] to child[i] + children[i]
    children: np.ndarray


def grow_tree(points: np.ndarray) -> Tree:
    """Cover tree over integer points of one length; none for no points."""
    place = np.arange(len(points))
    nodes = [(0, len(points), points[0])] if len(points) else []
    radius, child, children = [], [], []
    at = 0
    while at < len(nodes):
        low, high, centre = nodes[at]
        span = place[low:high].copy()
        away = np.sqrt(((points[span] - centre) ** 2).sum(axis=1))
        reach = float(away.max())
        radius.append(reach)
        child.append(len(nodes))
        if high - low > LEAF and reach > 0:
            done = low
            while len(span):
                near = away <= reach / 2
                group = span[near]
                place[done:done + len(group)] = group
                nodes.append((done, done + len(group), centre))
                done += len(group)
                span = span[~near]
                if len(span):
                    centre = points[span[0]]
                    away = np.sqrt(((points[span] - centre) ** 2).sum(axis=1))
        children.append(len(nodes) - child[-1])
        at += 1
    start, end = (np.array([n[i] for n in nodes], np.int64) for i in (0, 1))
    centres = np.array([n[2] for n in nodes], np.int64).reshape(len(nodes), points.shape[1])
    return Tree(points[place], place, start, end, centres, np.array(radius), np.array(child, np.int64), np.array(children, np.int64))


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances; exact, as doubles hold these whole numbers."""
    p, e = points.astype(np.float64), entries.astype(np.float64)
    return (p * p).sum(axis=1)[:, None] + (e * e).sum(axis=1) - 2 * (p @ e.T)


def _members(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of all spans that begin at ``start`` and hold ``size``."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def assign(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans (start, end, entry) of the tree's points with their nearest entry, ties to the first."""
    found = []
    open_nodes = np.arange(min(1, len(tree.start)))
    while len(open_nodes):
        squares = _distances(tree.centre[open_nodes], entries)
        best = squares.argmin(axis=1)
        rows = np.arange(len(best))
        reach = np.sqrt(np.maximum(squares[rows, best], 0)) + 2 * tree.radius[open_nodes] + SLACK
        squares[rows, best] = np.inf
        sure = (tree.radius[open_nodes] == 0) | (np.sqrt(np.maximum(squares.min(axis=1), 0)) > reach)
        known = open_nodes[sure]
        found.append((tree.start[known], tree.end[known], best[sure]))
        unsure = open_nodes[~sure]
        leaf = tree.children[unsure] == 0
        single = _members(tree.start[unsure[leaf]], (tree.end - tree.start)[unsure[leaf]])
        if len(single):
            found.append((single, single + 1, _distances(tree.points[single], entries).argmin(axis=1)))
        open_nodes = _members(tree.child[unsure[~leaf]], tree.children[unsure[~leaf]])
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    return tuple(np.concatenate(f) for f in zip(*found, strict=True))


def _pack(trees: list[Tree]) -> bytes:
    out = BytesIO()
    np.savez(out, **{f"{i}.{name}": a for i, tree in enumerate(trees) for name, a in tree._asdict().items()})
    return out.getvalue()


def _unpack(packed: bytes, parts: int) -> list[Tree]:
    held = np.load(BytesIO(packed))
    return [Tree(*(held[f"{i}.{name}"] for name in Tree._fields)) for i in range(parts)]


def _plant(batches: Iterator[pa.RecordBatch], edges: list[int]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows with one tree for each part of their vectors."""
    for batch in batches:
        for low in range(0, batch.num_rows, BLOCK):
            block = batch.slice(low, BLOCK)
            vectors = np.array(block.column("vector").to_pylist(), np.int64).reshape(block.num_rows, edges[-1])
            trees = [grow_tree(vectors[:, a:b]) for a, b in zip(edges, edges[1:])]
            rows = pa.ListArray.from_arrays([0, block.num_rows], block.column("row"))
            yield pa.RecordBatch.from_arrays([rows, pa.array([_pack(trees)])], ["rows", "trees"])


def _sum_parts(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Number and sum of the parts nearest to each entry, one row for each entry that has any."""
    count = [np.zeros(len(b), np.int64) for b in books]
    total = [np.zeros(b.shape, np.int64) for b in books]
    for batch in batches:
        for packed in batch.column("trees"):
            for part, tree in enumerate(_unpack(packed.as_py(), len(books))):
                start, end, entry = assign(tree, books[part])
                sums = np.vstack((np.zeros((1, books[part].shape[1]), np.int64), tree.points.cumsum(axis=0)))
                np.add.at(count[part], entry, end - start)
                np.add.at(total[part], entry, sums[end] - sums[start])
    rows = [(p, int(e), int(count[p][e]), total[p][e].tolist()) for p in range(len(books)) for e in np.flatnonzero(count[p])]
    part, entry, n, sums = zip(*rows, strict=True) if rows else ([], [], [], [])
    yield pa.RecordBatch.from_arrays(
        [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(n, pa.int64()), pa.array(sums, pa.list_(pa.int64()))],
        ["part", "entry", "n", "sums"],
    )


def _encode(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, packed in zip(batch.column("rows"), batch.column("trees")):
            codes = np.zeros((len(rows.values), len(books)), np.int32)
            error = np.zeros(len(codes), np.int64)
            for part, tree in enumerate(_unpack(packed.as_py(), len(books))):
                start, end, entry = assign(tree, books[part])
                codes[tree.place[_members(start, end - start)], part] = np.repeat(entry, end - start)
                error[tree.place] += ((tree.points - books[part][codes[tree.place, part]]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [rows.values, pa.array(codes.tolist(), pa.list_(pa.int32())), pa.array(error)], ["row", "code", "error"]
            )


class Compression(NamedTuple):
    """``codes``: the rows with code (entry numbers, one for each part) and error; ``codebooks``: entries of each part."""

    codes: DataFrame
    codebooks: list[np.ndarray]


def compress(
    rows: DataFrame, vector: str = "vector", order: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> Compression:
    """Codes for the whole-number vectors in column ``vector``, an array of long.

    The codebooks start as the parts of the first ``entries`` rows by ``order``
    (null last, ties by vector). An entry that no part is nearest to stays. Rows
    take no part and are dropped if their vector is null or empty or its length
    is not that of the first row's. ``error`` is the squared distance between a
    vector and what its code stands for. Columns named code or error are
    replaced; repeated rows each get their code. Distances are exact while
    components stay within ±2^23.
    """
    kept = F.struct(*[f"`{c}`" for c in rows.columns if c not in (vector, "code", "error")])
    rows = rows.select(kept.alias("row"), F.col(vector).alias("vector")).where(F.size("vector") > 0)
    by = [F.asc_nulls_last(F.col("row")[order]), F.asc("vector")]
    first = rows.orderBy(*by).select(F.size("vector")).first()
    row = rows.schema["row"].dataType
    coded = T.StructType().add("row", row).add("code", T.ArrayType(T.IntegerType())).add("error", "long")
    if first is None:
        return Compression(rows.sparkSession.createDataFrame([], coded).select("row.*", "code", "error"), [])
    edges = [first[0] * i // parts for i in range(parts + 1)]
    rows = rows.where(F.size("vector") == first[0])
    start = np.array([r[0] for r in rows.orderBy(*by).select("vector").limit(entries).collect()], np.int64)
    books = [start[:, a:b] for a, b in zip(edges, edges[1:])]
    blocks = T.StructType().add("rows", T.ArrayType(row)).add("trees", "binary")
    trees = materialize(rows.mapInArrow(partial(_plant, edges=edges), blocks), "trees")
    longest = max(b - a for a, b in zip(edges, edges[1:]))
    for _ in range(rounds):
        sums = trees.select("trees").mapInArrow(partial(_sum_parts, books=books), "part int, entry int, n long, sums array<long>")
        sums = sums.groupBy("part", "entry").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(longest)]).alias("sums")
        ).collect()
        books = [b.copy() for b in books]
        for r in sums:
            width = books[r.part].shape[1]
            books[r.part][r.entry] = np.array(r.sums[:width], np.int64) // r.n
    return Compression(trees.mapInArrow(partial(_encode, books=books), coded).select("row.*", "code", "error"), books)


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, parted by commas."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte code of every embedding in steps of 1/1024, with its error and that of its label's vectors.

    Vectors that are null or hold null or non-finite components are dropped.
    """
    rows = spark.read.parquet(table_path(tables_dir, "embeddings"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.coalesce(finite, F.lit(False))).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("vector")
    )
    found = compress(usable)
    codes = materialize(found.codes, "codes")
    by_label = codes.groupBy(F.col("label").alias("its label")).agg(F.sum("error").alias("label_error"))
    return codes.join(bounded_broadcast(by_label), F.col("label").eqNullSafe(F.col("its label")), "left").select(
        "vec_id", F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(codebook_digest(found.codebooks)).alias("codebooks_sha256"),
    )
