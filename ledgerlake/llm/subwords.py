"""Encode texts with a SentencePiece vocabulary by sampling distinct segmentations.

All ways to cut a text into pieces form a lattice. Adding Gumbel noise to the
log-probability of every path and keeping the k best draws k of them without
replacement. The noise need not be drawn path by path: the best value within
a set of paths is itself Gumbel distributed about the set's log-mass and, once
the best path is known, the best of the paths that leave it at a given node is
so too, cut off at the best value. So an A* search takes the best path, then
opens the one node whose remaining paths promise the next best, and so on.

Pieces never reach across a space, which parts the lattice into words. Each
distinct word's lattice is built once per task and used by all its occurrences.
Bytes that no piece covers take the vocabulary's byte pieces, so that decoding
gives back every text exactly.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlake.llm.staging import documents

MODEL_FILE = "piece_bpe_32k.model"
SAMPLES = 2
PART_BYTES = 1 << 20
BATCH_BYTES = 1 << 18
LATTICE_NODES = 1 << 21
WORDS = re.compile(rb" [^ ]{0,999}|[^ ]{1,1000}")  # longer words are cut
GOLDEN, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
ENCODED = "doc_id long, part int, sample int, ids array<int>, log_prob double, inclusion double"


class Vocabulary(NamedTuple):
    """A trie over the bytes of all pieces; a space stands for the word-start mark."""

    pieces: list[bytes]  # by id
    edges: np.ndarray  # sorted: node << 8 | byte
    nodes: np.ndarray  # where each edge leads
    piece_at: np.ndarray  # id of the piece that ends at a node, or -1
    weights: np.ndarray  # log-probability by id
    first_byte: int  # id of the piece for byte 0


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model with byte pieces.

    The scores of a merge-based model are only ranks, so the piece of rank r
    is given a probability in proportion to 1 / (r + 1).
    """
    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    pieces, usable = [b""] * size, {}
    for i in range(size):
        if model.is_byte(i):
            pieces[i] = bytes([int(model.id_to_piece(i)[3:5], 16)])
        elif not model.is_control(i) and not model.is_unknown(i):
            pieces[i] = model.id_to_piece(i).replace("▁", " ").encode()
            if b" " not in pieces[i][1:]:
                usable[pieces[i]] = i
    first_byte = next(i for i in range(size) if model.is_byte(i))
    prefixes = {b"": 0}
    edges = {}
    for piece in sorted(usable):
        for end in range(1, len(piece) + 1):
            if piece[:end] not in prefixes:
                prefixes[piece[:end]] = len(prefixes)
                edges[prefixes[piece[:end - 1]] << 8 | piece[end - 1]] = prefixes[piece[:end]]
    keys = np.array(sorted(edges))
    ranks = np.arange(1, size + 1)
    return Vocabulary(
        pieces, keys, np.array([edges[k] for k in keys.tolist()]),
        np.array([usable.get(p, -1) for p in prefixes]), -np.log(ranks * np.sum(1 / ranks)), first_byte,
    )


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) that depend on the 64-bit seeds alone."""
    x = (seeds ^ (seeds >> np.uint64(30))) * MIX
    x = (x ^ (x >> np.uint64(27))) * GOLDEN
    return ((x >> np.uint64(12)) + 0.5) / float(1 << 52)


def _below(log_mass: np.ndarray, most: float | np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The best perturbed value in sets of paths of given mass, known to be at most ``most``."""
    with np.errstate(divide="ignore", over="ignore"):
        return log_mass - np.log(np.exp(log_mass - most) - np.log(_uniform(seeds)))


class Lattices(dict):
    """The lattice of every known word: its first node, and the edges (pieces) that leave each node."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        parents, row = np.unique(vocabulary.edges >> 8, return_inverse=True)
        self.row = np.full(len(vocabulary.piece_at), len(parents), np.int32)
        self.row[parents] = np.arange(len(parents), dtype=np.int32)
        self.child = np.full((len(parents) + 1, 256), -1, np.int32)
        self.child[row, vocabulary.edges & 255] = vocabulary.nodes
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self.used, self.new = 0, []
        self.stop, self.first, self.count = np.zeros((3, LATTICE_NODES), np.int32)
        self.edges = 0  # filled in the arrays below, which have room for more
        self.piece = np.empty(LATTICE_NODES, np.min_scalar_type(len(self.vocabulary.pieces)))
        self.length = np.empty(LATTICE_NODES, np.min_scalar_type(max(map(len, self.vocabulary.pieces))))
        self.chance, self.upto = np.empty((2, LATTICE_NODES), np.float32)

    def __missing__(self, word: bytes) -> int:
        self[word] = at = self.used
        self.new.append(word)
        self.used += len(word)
        return at

    def find(self, words: list[bytes]) -> np.ndarray:
        """First node of every word."""
        if self.used + sum(map(len, words)) > LATTICE_NODES:
            self._reset()
        start = self.used
        found = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            self._build(start)
            self.new = []
        return found

    def leading(self, words: list[bytes]) -> np.ndarray:
        """The longest piece that each word starts with, its space included; -1 if there is none."""
        data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        start = np.cumsum([0, *map(len, words)])[:-1] + np.arange(len(words))
        best, item, node, depth = np.full(len(words), -1), np.arange(len(words)), np.zeros(len(words), np.int32), 0
        while len(item):  # the next word's space ends a search, as no piece reaches across it
            node = self.child[self.row[node], data[start[item] + depth]]
            item, node, depth = item[node >= 0], node[node >= 0], depth + 1
            piece = self.vocabulary.piece_at[node]
            best[item[piece >= 0]] = piece[piece >= 0]
        return best

    def _build(self, start: int) -> None:
        v, size = self.vocabulary, self.used - start
        data = np.frombuffer(b"".join(self.new), np.uint8)
        lengths = np.fromiter(map(len, self.new), np.int64, len(self.new))
        stop = np.repeat(np.cumsum(lengths), lengths)
        count, at, node, depth, found = np.zeros(size, np.int32), np.arange(size), np.zeros(size, np.int32), 0, []
        while len(at):
            node = self.child[self.row[node], data[at + depth]]
            known = node >= 0
            at, node, depth = at[known], node[known], depth + 1
            piece = v.piece_at[node]
            ends = piece >= 0
            here = at[ends]
            found.append((here, count[here], piece[ends], depth))
            count[here] += 1
            more = at + depth < stop[at]
            at, node = at[more], node[more]
        bare = np.flatnonzero(count == 0)
        found.append((bare, count[bare], v.first_byte + data[bare].astype(np.int64), 1))
        count[bare] = 1
        left = stop - np.arange(size)
        order = np.argsort(left, kind="stable")  # nodes nearest to their word's end come first
        counts = count[order]
        firsts = np.cumsum(counts) - counts
        first = np.empty(size, np.int64)
        first[order] = firsts
        piece, length, after = np.empty((3, int(counts.sum())), np.int64)
        for here, slot, pieces, depth in found:
            edge = first[here] + slot
            piece[edge], length[edge], after[edge] = pieces, depth, here + depth
        owner = np.repeat(np.arange(size), counts)
        weights, chance = v.weights[piece], np.empty(len(piece))
        mass = np.zeros(size + 1)  # log-mass of all paths from a node to its word's end
        inside = after < np.repeat(stop[order], counts)
        steps = np.concatenate(([0], np.flatnonzero(np.diff(left[order])) + 1, [size]))
        for low, high in zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True):
            edges = slice(int(firsts[low]), int(firsts[high]) if high < size else len(piece))
            starts, own = firsts[low:high] - firsts[low], owner[edges] - low
            paths = weights[edges] + np.where(inside[edges], mass[after[edges]], 0.0)
            scale = paths[starts]
            paths = np.exp(paths - scale[own])
            total = np.add.reduceat(paths, starts)
            mass[order[low:high]] = np.log(total) + scale
            chance[edges] = paths / total[own]
        sums = np.cumsum(chance)
        upto = sums - (sums[firsts] - chance[firsts])[owner]
        upto[firsts + counts - 1] = 2  # whatever the rounding, the last edge ends a search
        new = slice(start, self.used)
        self.stop[new], self.first[new], self.count[new] = stop + start, first + self.edges, count
        end = self.edges + len(piece)
        for name, values in (("piece", piece), ("length", length), ("chance", chance), ("upto", upto)):
            held = getattr(self, name)
            if end > len(held):
                wider = np.empty(max(end, 2 * len(held)), held.dtype)
                wider[:self.edges] = held[:self.edges]
                setattr(self, name, wider)
                held = wider
            held[self.edges:end] = values
        self.edges = end

    def draw(self, at: np.ndarray, stop: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Random paths from ``at`` to ``stop``: nodes and edges in order, and each path's length."""
        item, steps = np.flatnonzero(at < stop), []
        at, counts = at[item], np.zeros(len(seeds), np.int64)
        while len(item):
            u = _uniform(seeds[item] + np.uint64(len(steps)))
            edge = self.first[at].astype(np.int64)
            late = np.flatnonzero(self.upto[edge] <= u)
            while len(late):
                edge[late] += 1
                late = late[self.upto[edge[late]] <= u[late]]
            steps.append((item, at, edge))
            counts[item] += 1
            at = at + self.length[edge]
            more = at < stop[item]
            item, at = item[more], at[more]
        starts = np.cumsum(counts) - counts
        nodes, edges = np.zeros((2, int(counts.sum())), np.int64)
        for n, (item, at, edge) in enumerate(steps):
            nodes[starts[item] + n], edges[starts[item] + n] = at, edge
        return nodes, edges, counts


class _Path(NamedTuple):
    """A drawn segmentation; ``promise`` is the best value of the paths that leave it at each node."""

    node: np.ndarray
    edge: np.ndarray
    word: np.ndarray
    before: np.ndarray  # log-probability up to each node
    promise: np.ndarray
    log_prob: float
    taken: dict[int, list[int]]


def sample_segmentations(texts: list[bytes], seeds: np.ndarray, lattices: Lattices, k: int) -> list[list[tuple]]:
    """Up to ``k`` distinct segmentations of each text as (ids, log_prob, inclusion), best value first.

    The inclusion score is the chance that a segmentation is among those drawn,
    given the best value that was left out.
    """
    words = [WORDS.findall(t) for t in texts]
    starts = lattices.find([w for ws in words for w in ws])
    stops = lattices.stop[starts] if len(starts) else starts
    ends = np.cumsum([len(w) for w in words])
    turns = np.arange(max(map(len, words), default=0), dtype=np.uint64) * GOLDEN
    paths: list[list[_Path]] = [[] for _ in texts]
    # (text, path to leave or None, step to leave it at, edge taken there, value)
    opened = [(t, None, 0, 0, v) for t, v in enumerate((-np.log(-np.log(_uniform(seeds)))).tolist())]
    for sample in range(k):
        salts = seeds * GOLDEN + MIX * np.arange(sample + 1, sample + 2, dtype=np.uint64)
        begin, end, salt, sizes = [], [], [], []
        for t, path, step, edge, _ in opened:
            low, high = ends[t] - len(words[t]), ends[t]
            first = low if path is None else low + path.word[step]
            at = starts[first:high]
            if path is not None:
                at = np.concatenate(([path.node[step] + lattices.length[edge]], at[1:]))
            begin.append(at)
            end.append(stops[first:high])
            salt.append(salts[t] + turns[first - low:high - low])
            sizes.append(high - first)
        if not opened:
            break
        nodes, edges, counts = lattices.draw(*map(np.concatenate, (begin, end, salt)))
        word_of = np.repeat(np.arange(len(counts)), counts)
        word_ends = np.cumsum(sizes)
        cuts = np.searchsorted(word_of, np.concatenate(([0], word_ends))).tolist()
        chance = lattices.chance[edges].astype(np.float64)
        logs = np.log(chance)
        sums = np.concatenate(([0.0], np.cumsum(logs)))
        reached = [p.before[s] + np.log(float(lattices.chance[e])) if p else 0.0 for _, p, s, e, _ in opened]
        lengths = np.diff(cuts)
        before = sums[:-1] + np.repeat(np.array(reached) - sums[cuts[:-1]], lengths)
        with np.errstate(divide="ignore"):
            others = np.where(chance > 1 - 1e-6, -np.inf, np.log1p(-np.minimum(chance, 1.0)))  # beyond that is rounding
        noise = np.repeat(salts[[o[0] for o in opened]], lengths) + np.arange(len(nodes), dtype=np.uint64) * MIX
        noise -= np.repeat(np.array(cuts[:-1], np.uint64), lengths) * MIX
        promise = _below(before + others, np.repeat([o[4] for o in opened], lengths), noise + np.uint64(1))
        for i, (t, path, step, edge, _) in enumerate(opened):
            new = slice(cuts[i], cuts[i + 1])
            word = word_of[new] - (word_ends[i] - len(words[t]))
            whole = reached[i] + sums[new.stop] - sums[new.start]
            columns = (nodes[new], edges[new], word, before[new], promise[new])
            if path is not None:  # the nodes up to here stay with the path that was left
                kept = (path.node[:step + 1], np.append(path.edge[:step], edge), path.word[:step + 1],
                        path.before[:step + 1], np.full(step + 1, -np.inf))
                columns = map(np.concatenate, zip(kept, columns, strict=True))
            paths[t].append(_Path(*columns, float(whole), {}))
        opened = []
        if sample + 1 < k:
            for t, found in enumerate(paths):
                best = max(found, key=lambda p: p.promise.max(initial=-np.inf))
                value = float(best.promise.max(initial=-np.inf))
                if value > -np.inf:
                    step = int(best.promise.argmax())
                    opened.append((t, best, step, _leave(best, step, value, salts[t:t + 1], lattices), value))
    out = []
    for found in paths:
        rest = max((float(p.promise.max(initial=-np.inf)) for p in found), default=-np.inf)
        out.append([(
            lattices.piece[p.edge], p.log_prob, -math.expm1(-math.exp(min(p.log_prob - rest, 700.0)))
        ) for p in found])
    return out


def _leave(path: _Path, step: int, value: float, salt: np.ndarray, lattices: Lattices) -> int:
    """Pick the edge by which the next path leaves ``path``, and renew the promise of those that remain."""
    first = int(lattices.first[path.node[step]])
    chance = lattices.chance[first:first + int(lattices.count[path.node[step]])].astype(np.float64)
    taken = path.taken.setdefault(step, [int(path.edge[step]) - first])
    chance[taken] = 0
    sums = np.cumsum(chance)
    slot = int(np.searchsorted(sums, _uniform(salt + np.uint64(2))[0] * sums[-1], "right"))
    taken.append(slot)
    left = sums[-1] - chance[slot] if len(taken) < len(chance) else 0.0
    path.promise[step] = _below(path.before[step] + np.log(left), value, salt + np.uint64(3))[0] if left > 0 else -np.inf
    return slot + first


def _parts(text: bytes) -> Iterator[bytes]:
    """Cut a very long text, at a space if there is one."""
    low = 0
    while len(text) - low > PART_BYTES:
        space = text.rfind(b" ", low + 1, low + PART_BYTES)
        high = space if space > 0 else low + PART_BYTES
        yield text[low:high]
        low = high
    yield text[low:]


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, k: int) -> Iterator[pa.RecordBatch]:
    lattices = Lattices(vocabulary)

    def flush(rows: list[tuple]) -> pa.RecordBatch:
        seeds = np.array([r[2] for r in rows], np.uint64)
        drawn = sample_segmentations([r[3] for r in rows], seeds, lattices, k)
        flat = [(r[0], r[1], n, *d) for r, ds in zip(rows, drawn, strict=True) for n, d in enumerate(ds)]
        doc_id, part, sample, ids, log_prob, inclusion = zip(*flat, strict=True)
        offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(doc_id, pa.int64()), "part": pa.array(part, pa.int32()), "sample": pa.array(sample, pa.int32()),
            "ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32)),
            "log_prob": pa.array(log_prob, pa.float64()), "inclusion": pa.array(inclusion, pa.float64()),
        })

    rows, size = [], 0
    for batch in batches:
        for doc_id, seed, body in zip(*(batch[c] for c in ("doc_id", "seed", "body")), strict=True):
            for part, text in enumerate(_parts(body.as_py())):
                rows.append((doc_id.as_py(), part, (seed.as_py() + part * 0x9E3779B9) % (1 << 64), text))
                size += len(text)
                if size >= BATCH_BYTES:
                    yield flush(rows)
                    rows, size = [], 0
    if rows:
        yield flush(rows)


def _seeded(docs: DataFrame, seed: Column | None = None) -> DataFrame:
    body = F.coalesce("text", F.lit("")).cast("binary")
    seed = F.xxhash64("doc_id", "text") if seed is None else seed
    return docs.select(F.col("doc_id").cast("long"), seed.alias("seed"), body.alias("body"))


def encode(docs: DataFrame, vocabulary: Vocabulary, samples: int = SAMPLES, seed: Column | None = None) -> DataFrame:
    """Draw up to ``samples`` distinct segmentations of every text of ``docs`` (doc_id, text).

    Returns (doc_id, part, sample, ids, log_prob, inclusion), a row per
    segmentation. The draw depends only on ``seed``, a column of long, by
    default a hash of doc_id and text. A null or empty
    text has one segmentation, the empty one. Texts over 1 MB are encoded in
    parts, which keeps memory bounded.
    """
    return _seeded(docs, seed).mapInArrow(partial(_encode, vocabulary=vocabulary, k=samples), ENCODED)


def _decode(batches: Iterator[pa.RecordBatch], pieces: list[bytes]) -> Iterator[pa.RecordBatch]:
    table = pa.array(pieces, pa.binary())
    for batch in batches:
        ids = batch["ids"]
        joined = table.take(ids.flatten())  # the pieces lie one after the other, so every text is a range of them
        ends = np.frombuffer(joined.buffers()[1], np.int32)[:len(joined) + 1] if len(joined) else np.zeros(1, np.int32)
        cuts = np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy()))).astype(np.int64)
        body = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends[cuts]), joined.buffers()[2] or pa.py_buffer(b"")])
        yield pa.RecordBatch.from_arrays([*batch.columns, body], [*batch.schema.names, "body"])


def _encode_and_decode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, k: int) -> Iterator[pa.RecordBatch]:
    return _decode(_encode(batches, vocabulary, k), vocabulary.pieces)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``body``, the UTF-8 bytes that ``ids`` stand for."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(partial(_decode, pieces=vocabulary.pieces), f"{schema}, body binary")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled segmentations of every document, and a digest of the text they decode to.

    One Python worker a task does both, which halves the memory that they take.
    """
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    both = partial(_encode_and_decode, vocabulary=vocabulary, k=SAMPLES)
    decoded = _seeded(documents(spark, tables_dir)).mapInArrow(both, f"{ENCODED}, body binary")
    return decoded.withColumn("text_sha256", F.sha2("body", 256)).drop("body")
