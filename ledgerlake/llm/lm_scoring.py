"""Score texts with a small causal self-attention model over subword ids.

The model predicts the subword that each word starts with from those of the
words before it; which of the words with that start follows is left to their
counts in the whole training corpus. Subwords beyond the most frequent ones
share one class. A class is predicted in two steps, its group and then its place
in the group, so that a token needs 32 probabilities instead of 256. The model
sees a text in blocks: each block attends to itself, causally, and to the block
before, so that the windows overlap and every token is scored once, with at
least a block of context.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.near_duplicates import TO_LOWER
from ledgerlake.llm.staging import FILE_SHIFT, documents, with_row
from ledgerlake.llm.subwords import MODEL_FILE, Lattices, Vocabulary, read_vocabulary
from ledgerlake.sources.tables import materialize

CLASSES = 256
GROUP = 16  # classes in a group, and groups
OTHER, END, BLANK = CLASSES - 2, CLASSES - 1, CLASSES  # BLANK fills up blocks
BLOCK = 32
WIDTH = 32
TRAIN_DOCS = 2_000
TRAIN_BLOCKS = 20_000
STEPS = 300
BATCH_BLOCKS = 64
TRAIN_BATCH = 128
BATCH_BYTES = 4 << 20
RATE = 0.01
PASS_RATE = 0.002  # of the pass over all texts
WEIGHT_UNITS = 1 << 20
LARGEST = 60.0  # keeps exponentials finite
NOT_YET = np.tri(BLOCK, 2 * BLOCK, BLOCK, bool)  # (token, key): what a token may see
DISTANCE = np.clip(BLOCK + np.arange(BLOCK)[:, None] - np.arange(2 * BLOCK), 0, None)


class Words(NamedTuple):
    """The words of some texts, each text closed by an empty word that stands for its end."""

    distinct: list[bytes]
    word: np.ndarray  # place in ``distinct``, in text order
    sizes: np.ndarray  # words of each text, its end included


def split_words(bodies: list[bytes]) -> Words:
    """Lower-case A-Z and split at white space."""
    texts = [[*b.translate(TO_LOWER).split(), b""] for b in bodies]
    places: dict[bytes, int] = {}
    words = [places.setdefault(w, len(places)) for t in texts for w in t]
    return Words(list(places), np.array(words, np.int64), np.fromiter(map(len, texts), np.int64, len(texts)))


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, Words]]:
    """Rows (all columns but the last, ``body``) and their words, a few megabytes of one file at a time.

    The first column is the row key. Keys of one file lie close together.
    """
    rows, bodies, size = [], [], 0
    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns[:-1]]
        for i, body in enumerate(batch["body"]):
            row = tuple(c[i] for c in columns)
            if rows and (size >= BATCH_BYTES or row[0] >> FILE_SHIFT != rows[-1][0] >> FILE_SHIFT):
                yield rows, split_words(bodies)
                rows, bodies, size = [], [], 0
            rows.append(row)
            bodies.append(body.as_py())
            size += len(bodies[-1])
    if rows:
        yield rows, split_words(bodies)


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of some documents: its training count, and row << 32 | times from a base row."""
    for rows, words in _batches(batches):
        row, learn = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.int64)
        doc = np.repeat(np.arange(len(rows)), words.sizes)
        pairs, times = np.unique(words.word * len(rows) + doc, return_counts=True)
        word, doc = np.divmod(pairs, len(rows))
        offsets = np.searchsorted(word, np.arange(len(words.distinct) + 1)).astype(np.int32)
        packed = (row[doc] - row.min()) << 32 | times
        yield pa.RecordBatch.from_pydict({
            "word": pa.array(words.distinct, pa.binary()),
            "n": np.bincount(word, times * learn[doc], len(words.distinct)).astype(np.int64),
            "base": np.full(len(words.distinct), row.min()),
            "docs": pa.ListArray.from_arrays(offsets, packed),
        })


def _piece_totals(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Training tokens and distinct words by leading piece; -2 for the end of a text."""
    lattices = Lattices(vocabulary)
    for batch in batches:
        words = batch["word"].to_pylist()
        pieces = np.where([w == b"" for w in words], -2, lattices.leading(words))
        piece, at = np.unique(pieces, return_inverse=True)
        n = np.bincount(at, batch["n"].to_numpy(), len(piece)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"piece": piece, "n": n, "v": np.bincount(at, minlength=len(piece))})


class Classes(NamedTuple):
    """How words are sorted into classes by their leading piece."""

    of_piece: np.ndarray  # by piece id; the last entry serves words without one
    log_totals: np.ndarray  # log10 of the smoothed training tokens of each class

    def sequence(self, words: Words, lattices: Lattices) -> np.ndarray:
        found = self.of_piece[lattices.leading(words.distinct)]
        found[[i for i, w in enumerate(words.distinct) if not w]] = END
        return found[words.word]


def make_classes(totals: list[tuple[int, int, int]], vocabulary: Vocabulary) -> Classes:
    """``totals`` has (piece, tokens, distinct words)."""
    of_piece = np.full(len(vocabulary.pieces) + 1, OTHER)
    frequent = sorted((t for t in totals if t[0] >= 0), key=lambda t: (-t[1], t[0]))[:OTHER]
    for c, (piece, _, _) in enumerate(frequent):
        of_piece[piece] = c
    tokens, distinct = np.zeros((2, CLASSES))
    for piece, n, v in totals:
        c = END if piece == -2 else of_piece[piece]
        tokens[c] += n
        distinct[c] += v
    return Classes(of_piece, np.log10(tokens + 0.5 * (distinct + 1)))


def blocks(classes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs of each block and the block before it, targets, and each block's text.

    A text's first input is the end of a text before it. BLANK fills up.
    """
    counts = -(-sizes // BLOCK)
    first = np.cumsum(counts) - counts
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(classes)) + np.repeat(first * BLOCK - starts, sizes)
    own, target = np.full((2, int(counts.sum()) * BLOCK), BLANK)
    before = np.roll(classes, 1)
    before[starts] = END
    own[place], target[place] = before, classes
    own, target = own.reshape(-1, BLOCK), target.reshape(-1, BLOCK)
    earlier = np.roll(own, 1, axis=0)
    earlier[first] = BLANK
    return np.hstack((earlier, own)), target, np.repeat(np.arange(len(sizes)), counts)


def sorted_targets(target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all real targets in order of their class, and these classes."""
    order = np.argsort(target.astype(np.int16), axis=None, kind="stable")
    wanted = target.ravel()[order]
    real = np.searchsorted(wanted, BLANK)
    return order[:real], wanted[:real]


def sums_by_class(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the rows of each class, BLANK included."""
    order = np.argsort(classes.astype(np.int16), axis=None, kind="stable")
    found, first = np.unique(classes.ravel()[order], return_index=True)
    out = np.zeros((CLASSES + 1, rows.shape[1]), rows.dtype)
    out[found] = np.add.reduceat(rows[order], first)
    return out


class Attention:
    """One head of masked attention and a direct path from the last token, trained with Adam."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(WIDTH)).astype(np.float32)
        self.weights = {
            "embed": draw(CLASSES + 1, WIDTH), "query": draw(WIDTH, WIDTH), "key": draw(WIDTH, WIDTH),
            "value": draw(WIDTH, WIDTH), "direct": draw(WIDTH, WIDTH), "near": np.zeros(2 * BLOCK, np.float32),
            "group": draw(WIDTH, GROUP), "group_bias": np.zeros(GROUP, np.float32),
            "place": draw(GROUP, WIDTH, GROUP), "place_bias": np.zeros((GROUP, GROUP), np.float32),
        }

    def forward(self, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """What is known at each token of the next one (block, token, WIDTH), and what the gradient needs.

        There are few classes, so each is projected once and tokens look the results up.
        """
        w = self.weights
        own, embed = keys[:, BLOCK:], w["embed"]
        q, k = (embed @ (w["query"] / np.float32(np.sqrt(WIDTH))))[own], (embed @ w["key"])[keys]
        v, direct = (embed @ w["value"])[keys], (embed @ w["direct"])[own]
        a = q @ k.transpose(0, 2, 1)
        a += w["near"][DISTANCE]
        np.exp(np.minimum(a, LARGEST, out=a), out=a)
        a *= NOT_YET & (keys != BLANK)[:, None]
        a /= a.sum(axis=2, keepdims=True) + np.float32(1e-30)  # a blank token sees nothing
        direct += a @ v
        return np.tanh(direct, out=direct), q, k, v, a

    def predict(self, z: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[slice]]:
        """Probabilities of all groups, and of all places in the target's group, for rows sorted by target."""
        w = self.weights
        ends = np.searchsorted(target, np.arange(0, CLASSES + 1, GROUP))
        parts = [slice(*e) for e in zip(ends[:-1], ends[1:], strict=True)]
        group, place = z @ w["group"] + w["group_bias"], np.empty((len(z), GROUP), z.dtype)
        for i, part in enumerate(parts):
            place[part] = z[part] @ w["place"][i] + w["place_bias"][i]
        for p in (group, place):
            np.exp(np.minimum(p, LARGEST, out=p), out=p)
            p /= p.sum(axis=1, keepdims=True)
        return group, place, parts

    def gradient(self, keys: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        w, root = self.weights, np.float32(np.sqrt(WIDTH))
        z, q, k, v, a = self.forward(keys)
        flat = lambda m: m.reshape(-1, m.shape[-1])
        order, wanted = sorted_targets(target)
        known = flat(z)[order]
        group, place, parts = self.predict(known, wanted)
        row = np.arange(len(order))
        for p, right in ((group, wanted // GROUP), (place, wanted % GROUP)):
            p[row, right] -= 1
            p /= np.float32(max(1, len(order)))
        g = {"group": known.T @ group, "group_bias": group.sum(axis=0)}
        g["place"] = np.stack([known[part].T @ place[part] for part in parts])
        g["place_bias"] = np.stack([place[part].sum(axis=0) for part in parts])
        dz = group @ w["group"].T
        for i, part in enumerate(parts):
            dz[part] += place[part] @ w["place"][i].T
        dh = np.zeros_like(z)
        flat(dh)[order] = dz * (1 - known * known)
        da = dh @ v.transpose(0, 2, 1)
        ds = a * (da - (da * a).sum(axis=2, keepdims=True))
        g["near"] = np.bincount(DISTANCE.ravel(), ds.sum(axis=0).ravel(), 2 * BLOCK).astype(np.float32)
        g["embed"] = np.zeros_like(w["embed"])
        heads = np.ascontiguousarray(keys[:, BLOCK:])
        for name, seen, parts in (
            ("query", heads, ds @ k / root), ("direct", heads, dh), ("key", keys, ds.transpose(0, 2, 1) @ q),
            ("value", keys, a.transpose(0, 2, 1) @ dh),
        ):
            total = sums_by_class(seen, flat(parts))
            g[name] = w["embed"].T @ total
            g["embed"] += total @ w[name].T
        return g

    def fit(self, batches: Iterable[tuple[np.ndarray, np.ndarray, float]]) -> None:
        """A step of Adam for each (keys, target, rate)."""
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step, (keys, target, rate) in enumerate(batches):
            for name, g in self.gradient(keys, target).items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                fair = mean[name] / (1 - 0.9 ** (step + 1)), square[name] / (1 - 0.99 ** (step + 1))
                self.weights[name] -= np.float32(rate) * fair[0] / (np.sqrt(fair[1]) + np.float32(1e-8))

    def train(self, keys: np.ndarray, target: np.ndarray, steps: int = STEPS, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        picks = (rng.integers(0, len(keys), min(TRAIN_BATCH, len(keys))) for _ in range(steps if len(keys) else 0))
        self.fit((keys[p], target[p], RATE * min(1, 2 * (1 - step / steps))) for step, p in enumerate(picks))

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def set_flat(self, values: np.ndarray) -> None:
        ends = np.cumsum([w.size for w in self.weights.values()])
        for (name, w), part in zip(self.weights.items(), np.split(values, ends[:-1]), strict=True):
            self.weights[name] = part.reshape(w.shape).astype(np.float32)

    def log10(self, keys: np.ndarray, target: np.ndarray) -> np.ndarray:
        """log10 probability of each block's targets."""
        out = np.zeros(len(keys))
        for low in range(0, len(keys), BATCH_BLOCKS):
            part = slice(low, low + BATCH_BLOCKS)
            order, wanted = sorted_targets(target[part])
            group, place, _ = self.predict(self.forward(keys[part])[0].reshape(-1, WIDTH)[order], wanted)
            row = np.arange(len(order))
            found = np.log10(group[row, wanted // GROUP]) + np.log10(place[row, wanted % GROUP])
            out[part] = np.bincount(order // BLOCK, found, len(out[part]))
        return out


def _training_blocks(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, classes: Classes) -> Iterator[pa.RecordBatch]:
    lattices = Lattices(vocabulary)
    for _, words in _batches(batches):
        keys, target, _ = blocks(classes.sequence(words, lattices), words.sizes)
        both = np.hstack((keys, target)).astype(np.int32)
        yield pa.RecordBatch.from_pydict({"block": pa.array([b.tobytes() for b in both], pa.binary())})


def _learn_all(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, classes: Classes, model: Attention
) -> Iterator[pa.RecordBatch]:
    """Train ``model`` once on every block of some texts; its weights times the number of blocks.

    Weights are whole numbers of 1 / ``WEIGHT_UNITS``, so that their sums do not depend on the order.
    """
    lattices = Lattices(vocabulary)
    seen = 0

    def steps() -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        nonlocal seen
        for _, words in _batches(batches):
            keys, target, _ = blocks(classes.sequence(words, lattices), words.sizes)
            order = np.random.default_rng(len(keys)).permutation(len(keys))
            for part in np.array_split(order, -(-len(keys) // TRAIN_BATCH)):
                yield keys[part], target[part], PASS_RATE
            seen += len(keys)

    model.fit(steps())
    if seen:
        weights = np.rint(model.flat().astype(np.float64) * WEIGHT_UNITS).astype(np.int64)
        yield pa.RecordBatch.from_pydict({
            "place": np.arange(len(weights)), "total": weights * seen, "blocks": np.full(len(weights), seen),
        })


def _in_context(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, classes: Classes, model: Attention
) -> Iterator[pa.RecordBatch]:
    """Of each text: its tokens, and the log10 probability of its classes over their totals."""
    lattices = Lattices(vocabulary)
    for rows, words in _batches(batches):
        sequence = classes.sequence(words, lattices)
        keys, target, text = blocks(sequence, words.sizes)
        doc = np.repeat(np.arange(len(rows)), words.sizes)
        score = np.bincount(text, model.log10(keys, target), len(rows))
        score -= np.bincount(doc, classes.log_totals[sequence], len(rows))
        row, doc_id, held_out = zip(*rows, strict=True)
        yield pa.RecordBatch.from_pydict({
            "row": pa.array(row, pa.int64()), "doc_id": pa.array(doc_id, pa.int64()), "held_out": pa.array(held_out, pa.bool_()),
            "n_tokens": words.sizes, "context": score,
        })


def score_texts(docs: DataFrame, held_out: Column, vocabulary: Vocabulary, train_docs: int = TRAIN_DOCS) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text) under the model and under word counts.

    Word counts and the attention model's weights come from all documents that
    are not held out. Training starts on about ``train_docs`` of them and at most
    ``TRAIN_BLOCKS`` blocks; from there every task goes once over all texts it
    has, and the mean of their weights is the model. A null text is an empty one, of which only the end
    is scored. Where ``held_out`` is null, the row is neither held out nor
    learned from. Returns row, doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score.
    """
    body = F.coalesce("text", F.lit("")).cast("binary").alias("body")
    texts = with_row(docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), body))
    learn = F.coalesce(~F.col("held_out"), F.lit(False)).alias("learn")
    postings = materialize(
        texts.select("row", learn, "body").mapInArrow(_postings, "word binary, n long, base long, docs array<long>"), "postings"
    )
    counts = materialize(postings.where("n > 0").groupBy("word").agg(F.sum("n").alias("n")), "counts")
    totals = counts.mapInArrow(partial(_piece_totals, vocabulary=vocabulary), "piece long, n long, v long")
    totals = [tuple(t) for t in totals.groupBy("piece").agg(F.sum("n"), F.sum("v")).collect()]
    tokens, distinct = sum(t[1] for t in totals), sum(t[2] for t in totals)
    classes = make_classes(totals, vocabulary)

    share = F.lit(float(train_docs)) / max(1, texts.where(learn).count())
    sample = texts.where(learn).where(F.pmod(F.xxhash64("row"), F.lit(1 << 20)) < share * (1 << 20)).select("row", "body")
    drawn = sample.mapInArrow(partial(_training_blocks, vocabulary=vocabulary, classes=classes), "block binary")
    drawn = drawn.orderBy(F.xxhash64("block"), "block").limit(TRAIN_BLOCKS).collect()
    table = np.frombuffer(b"".join(r.block for r in drawn), np.int32).reshape(-1, 3 * BLOCK)
    model = Attention()
    model.train(table[:, :2 * BLOCK], table[:, 2 * BLOCK:])

    learned = texts.where(learn).select("row", "body").mapInArrow(
        partial(_learn_all, vocabulary=vocabulary, classes=classes, model=model), "place long, total long, blocks long"
    )
    mean = learned.groupBy("place").agg((F.sum("total") / F.sum("blocks")).alias("mean")).orderBy("place").collect()
    if mean:
        model.set_flat(np.array([r.mean for r in mean]) / WEIGHT_UNITS)

    in_context = texts.select("row", "doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "body").mapInArrow(
        partial(_in_context, vocabulary=vocabulary, classes=classes, model=model),
        "row long, doc_id long, held_out boolean, n_tokens long, context double",
    )
    times = F.col("doc").bitwiseAND(F.lit((1 << 32) - 1))
    known = F.coalesce(F.col("c"), F.lit(0))
    by_count = (
        postings.select("word", "base", "docs").join(counts.withColumnRenamed("n", "c"), "word", "left")
        .select(known.alias("c"), "base", F.explode("docs").alias("doc"))
        .groupBy((F.col("base") + F.shiftright("doc", 32)).alias("row"))
        .agg(F.sum(times * F.log10(F.col("c") + 0.5)).alias("counted"), F.sum(F.when(F.col("c") > 0, times).otherwise(0)).alias("n_known"))
    )
    every = float(np.log10(tokens + 0.5 * (distinct + 1)))
    return in_context.join(by_count, "row").select(
        "row", "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("counted") - F.col("n_tokens") * every).alias("base_score"), (F.col("counted") + F.col("context")).alias("score"),
    )


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model and word-count scores of every document, learned from four fifths of them."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 1
    return score_texts(documents(spark, tables_dir), held_out, vocabulary).drop("row")
