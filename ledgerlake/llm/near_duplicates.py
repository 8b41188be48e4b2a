"""SimHash near-duplicates, searched by the generalised pigeonhole principle.

Fingerprints within k bits of each other can't differ by more than t_i bits in
every part i of the 64 bits once the t_i + 1 add up to k + 1. So the bits are
grouped into parts by correlation, and dynamic programming gives each part the
threshold that keeps the estimated number of candidates lowest (-1: the part
isn't probed). The same principle holds for the bits outside a part: cut into
k + 1 pieces, at least one piece is equal. Only fingerprints that meet another
one in a probed part and in such a piece are verified; few meet there by chance,
however many there are. Two fingerprints are within k bits exactly when flipping up to k/2
bits of each can give the same value, so verifying is a grouping by such
values, which links each fingerprint to the smallest one near it and never
lists the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.llm.components import components
from ledgerlake.llm.staging import documents, with_row
from ledgerlake.sources.tables import materialize

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
TO_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
CHUNK = 1 << 16


def simhash(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text as a signed 64-bit integer; 0 if it has no word."""
    words = (text or b"").translate(TO_LOWER).split()
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < width else map(
        b" ".join, zip(*(words[i:] for i in range(width)), strict=False)
    )
    n = max(1, len(words) - width + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, CHUNK):
        ones += np.unpackbits(
            hashes[i:i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        ).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def _fingerprint(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for b in batches:
        prints = pa.array((simhash(x.as_py(), width) for x in b["body"]), pa.int64())
        yield pa.RecordBatch.from_arrays([b["row"], b["doc_id"], prints], ["row", "doc_id", "print"])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(row, doc_id, print) for every row of ``docs``."""
    bodies = with_row(docs.select("doc_id", F.col("text").cast("binary").alias("body")))
    bodies = bodies.withColumn("doc_id", F.col("doc_id").cast("long"))
    return bodies.mapInArrow(partial(_fingerprint, width=width), "row long, doc_id long, print long")


def _bit_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((BITS, BITS), np.int64)
    for b in batches:
        bits = np.unpackbits(b["print"].to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += np.rint(bits.T.astype(np.float32) @ bits.astype(np.float32)).astype(np.int64)
    i, j = np.indices(total.shape)
    yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, total)], ["i", "j", "n"])


def correlated_parts(together: np.ndarray, rows: int, count: int) -> list[list[int]]:
    """Cut the bits into ``count`` parts of like size, each of bits that go together."""
    p = together.diagonal() / rows
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    close = np.abs(together / rows - np.outer(p, p)) / np.outer(spread, spread)
    left, parts = list(range(BITS)), []
    for k in range(count, 0, -1):
        part = [left.pop(0)]
        while len(part) < (len(left) + len(part)) // k:
            part.append(left.pop(int(np.argmax(close[np.ix_(part, left)].sum(axis=0)))))
        parts.append(sorted(part))
    return parts


def _mask(positions: Iterable[int]) -> int:
    """The bits at ``positions`` set, as a signed 64-bit integer."""
    mask = sum(1 << b for b in positions)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _flips(positions: list[int], most: int) -> list[int]:
    """Every mask that flips up to ``most`` of the bits at ``positions``."""
    return [_mask(c) for k in range(most + 1) for c in combinations(positions, k)]


def thresholds(costs: list[list[float]], budget: int) -> tuple[float, list[int]]:
    """Cheapest t_i >= -1 with the t_i + 1 adding up to ``budget``; costs[i][t] is part i's at t."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for spent, (value, chosen) in best.items():
            for t in range(-1, budget - spent):
                option = (value + (cost[t] if t >= 0 else 0.0), [*chosen, t])
                at = spent + t + 1
                if at not in following or option < following[at]:
                    following[at] = option
        best = following
    return best[budget]


def _pieces_beside(part: list[int], max_bits: int) -> list[list[int]]:
    """The bits outside ``part`` in ``max_bits`` + 1 pieces."""
    others = [b for b in range(BITS) if b not in part]
    return [others[i::max_bits + 1] for i in range(max_bits + 1)]


def plan_probes(prints: DataFrame, max_bits: int) -> list[tuple[list[int], int]]:
    """The (bits, threshold) to probe, from counts over all distinct fingerprints."""
    rows = prints.count()
    together = np.zeros((BITS, BITS))
    for r in prints.mapInArrow(_bit_sums, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n").alias("n")).collect():
        together[r.i, r.j] = r.n
    ones = together.diagonal() / max(rows, 1)
    apart = 2 * ones * (1 - ones)
    cuts = [correlated_parts(together, max(rows, 1), k) for k in range(2, max_bits + 2)]
    parts = [part for cut in cuts for part in cut]
    masks = F.array(*[F.lit(_mask(p)) for p in parts])
    n = F.col("count").cast("double")
    meet = {r.part: r.pairs for r in (
        prints.select("print", F.posexplode(masks).alias("part", "mask"))
        .groupBy("part", F.col("print").bitwiseAND(F.col("mask")).alias("key")).count().where("count > 1")
        .groupBy("part").agg(F.sum(n * (n - 1)).alias("pairs")).collect()
    )}
    verify = len(_flips(list(range(BITS)), max_bits // 2))  # rows that verifying a candidate costs
    best = (np.inf, [])
    for at, cut in enumerate(cuts):
        found, probing = [], []
        for i, part in enumerate(cut):
            # pairs that differ in just t given bits, as odds against agreeing there
            odds, term, more = apart[part] / np.maximum(1 - apart[part], 1e-9), 1.0, 0.0
            pieces = _pieces_beside(part, max_bits)
            pairs = meet.get(sum(map(len, cuts[:at])) + i, 0.0) * sum(np.prod(1 - apart[piece]) for piece in pieces)
            found.append([])
            probing.append([])
            for t in range(max_bits + 1):
                found[i].append(min(rows, pairs * (1 + more)))
                # a candidate can come back from each of its keys
                probing[i].append((rows + found[i][t]) * len(_flips(part, (t + 1) // 2)) * len(pieces))
                term *= odds.sum() / (t + 1)
                more += term
        # parts may find the same candidates, which are verified once, or each its own
        for weight in (verify, 0):
            costs = [[weight * c + p for c, p in zip(*part, strict=True)] for part in zip(found, probing, strict=True)]
            chosen = [(i, t) for i, t in enumerate(thresholds(costs, max_bits + 1)[1]) if t >= 0]
            value = verify * max(found[i][t] for i, t in chosen) + sum(probing[i][t] for i, t in chosen)
            if value < best[0]:
                best = (value, [(cut[i], t) for i, t in chosen])
    return best[1]


def _keys(number: int, part: list[int], threshold: int, max_bits: int) -> Column:
    """Where fingerprints within ``threshold`` bits on ``part`` and ``max_bits`` on all meet."""
    own = F.col("print").bitwiseAND(F.lit(_mask(part)))
    flips = F.array(*[F.lit(m) for m in _flips(part, (threshold + 1) // 2)])
    pieces = F.array(*[F.lit(_mask(piece)) for piece in _pieces_beside(part, max_bits)])
    return F.flatten(F.transform(pieces, lambda piece: F.transform(flips, lambda m: F.struct(
        F.lit(number).alias("part"), piece.alias("piece"), own.bitwiseXOR(m).bitwiseOR(F.col("print").bitwiseAND(piece)).alias("key")
    ))))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all of ``prints`` (distinct) within ``max_bits`` of each other."""
    if max_bits % 2:
        raise ValueError("max_bits must be even: both fingerprints are moved by half of it")
    probes = plan_probes(prints, max_bits) if max_bits else []
    candidates = prints
    if probes:
        probed = prints.select("print", F.inline(F.flatten(F.array(*[_keys(i, *p, max_bits) for i, p in enumerate(probes)]))))
        keys = ["part", "piece", "key"]
        shared = probed.groupBy(*keys).count().where("count > 1").drop("count")
        candidates = materialize(probed.join(shared, keys, "left_semi").select("print").distinct(), "candidates")
    flips = F.array(*[F.lit(m) for m in _flips(list(range(BITS)), max_bits // 2)])
    moved = candidates.select("print", F.explode(flips).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("value")
    )
    hubs = moved.groupBy("value").agg(F.min("print").alias("b"), F.count("*").alias("n")).where("n > 1")
    return moved.join(hubs, "value").where("print != b").select(F.col("print").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns a row per row of ``docs``: row, doc_id, fingerprint (16 hex
    digits), component_id (smallest doc_id of the group) and kept, which is
    true for one row of each group, the one with that doc_id. Texts without
    words, null ones too, share the fingerprint zero. Null ids come last: a
    group of them alone has a null component_id.
    """
    rows = materialize(fingerprints(docs, width), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    prints = materialize(rows.groupBy("print").agg(first.alias("first")), "prints")
    roots = components(near_links(prints.select("print"), max_bits))
    rooted = prints.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("keep"))
    owner = rooted.join(groups, "root").select("print", "keep")
    return rows.join(owner, "print").select(
        "row", "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("keep.doc_id").alias("component_id"), (F.col("row") == F.col("keep.row")).alias("kept"),
    )


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, tables_dir)).drop("row")
