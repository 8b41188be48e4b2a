"""Score texts for quality with a generalised additive model.

A text is summed up by a few measures of its characters, words and lines. Each
measure is cut into bins, and the model is one table of log-odds for each
measure and for the pairs of measures that tell most together. The tables are
learned by boosting: in turn, each gets a small step towards the labels, fitted
as a shallow tree over its bins. A score is the sum of one entry of each table.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.staging import documents
from ledgerlake.sources.tables import materialize, table_path

TRAIN_ROWS = 50_000
BINS = 32
PAIR_BINS = 8
PAIRS = 8
CYCLES = 150
RATE = 0.1
DEPTH = 2
RIDGE = 1.0
GOOD = 0.7

MEASURES = (
    "bytes", "words", "word length", "longest word", "capitals", "digits", "sentence marks", "other marks", "spaces",
    "beyond ASCII", "distinct words", "commonest word", "distinct lines", "line length", "compressed size",
)


def _bytes_of(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters.encode(), np.uint8))


_CAPITALS = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = _CAPITALS | _bytes_of("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) > 127)
_DIGITS = _bytes_of("0123456789")
_SENTENCE_MARKS = _bytes_of(".,;:'\"()?-")
_SPACES = _bytes_of(" \t\n\r\v\f")
_OTHER_MARKS = ~(_LETTERS | _DIGITS | _SENTENCE_MARKS | _SPACES)


def measure(text: str | None) -> list[float]:
    """The measures of a whole text; all 0 if it is null or empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    if not raw:
        return [0.0] * len(MEASURES)
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = raw.split(), raw.split(b"\n")
    counts = Counter(words)
    n, letters = len(raw), max(1, int(seen[_LETTERS].sum()))
    n_words = max(1, len(words))
    return [
        math.log(n), math.log1p(len(words)), sum(map(len, words)) / n_words, math.log1p(max(map(len, words), default=0)),
        seen[_CAPITALS].sum() / letters, seen[_DIGITS].sum() / n, seen[_SENTENCE_MARKS].sum() / n,
        seen[_OTHER_MARKS].sum() / n, seen[_SPACES].sum() / n, seen[128:].sum() / n,
        len(counts) / n_words, max(counts.values(), default=0) / n_words, len(set(lines)) / len(lines),
        math.log(n / len(lines)), len(zlib.compress(raw, 1)) / n,
    ]


def measures_of(text: Column) -> Column:
    """The measures of a text column as an array of double."""

    @F.pandas_udf("array<double>")
    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([measure(t) for t in texts], dtype=object)

    return each.asNondeterministic()(text)


class Model(NamedTuple):
    base: float  # log-odds before any table
    edges: list[np.ndarray]  # of each measure's bins
    tables: list[np.ndarray]  # log-odds by bin
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]  # log-odds by both coarse bins


def bins_of(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bin numbers (measure, row) of measures (row, measure)."""
    return np.array([np.searchsorted(e, v, side="right") for e, v in zip(edges, values.T, strict=True)]).reshape(len(edges), -1)


def _coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def log_odds(values: np.ndarray, model: Model) -> np.ndarray:
    bins = bins_of(values, model.edges)
    total = np.full(len(values), model.base)
    for table, b in zip(model.tables, bins, strict=True):
        total += table[b]
    for (i, j), table in zip(model.pairs, model.pair_tables, strict=True):
        total += table[_coarse(bins[i]), _coarse(bins[j])]
    return total


def _leaf(slope: np.ndarray, bend: np.ndarray) -> float:
    return -slope.sum() / (bend.sum() + RIDGE)


def shallow_tree(slope: np.ndarray, bend: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Best steps by bin for the loss's first and second derivatives, constant within each of 2^depth leaves."""
    if depth and len(slope) > 1:
        left_s, left_b = slope.cumsum()[:-1], bend.cumsum()[:-1]
        gain = left_s**2 / (left_b + RIDGE) + (slope.sum() - left_s) ** 2 / (bend.sum() - left_b + RIDGE)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > slope.sum() ** 2 / (bend.sum() + RIDGE) + 1e-12:
            return np.concatenate([shallow_tree(slope[s], bend[s], depth - 1) for s in (slice(cut), slice(cut, None))])
    return np.full(len(slope), _leaf(slope, bend))


def crossed_cut(slope: np.ndarray, bend: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain of the best pair of cuts, one for each measure, and the steps of its four quarters."""
    s, b = (a.cumsum(axis=0).cumsum(axis=1) for a in (slope, bend))

    def quarters(a: np.ndarray) -> np.ndarray:
        both, low, left = a[:-1, :-1], a[:-1, -1:], a[-1:, :-1]
        return np.array([both, low - both, left - both, a[-1, -1] - low - left + both])

    gain = (quarters(s) ** 2 / (quarters(b) + RIDGE)).sum(axis=0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    steps = np.empty(slope.shape)
    for rows in (slice(i + 1), slice(i + 1, None)):
        for columns in (slice(j + 1), slice(j + 1, None)):
            steps[rows, columns] = _leaf(slope[rows, columns], bend[rows, columns])
    return float(gain[i, j]), steps


def fit(values: np.ndarray, good: np.ndarray) -> Model:
    """Learn from measures (row, measure) and labels 0 or 1.

    Without rows every score is 0.5; with labels of one kind only, all scores
    are alike.
    """
    n_measures = len(MEASURES)
    base = math.log((good.sum() + 0.5) / (len(good) - good.sum() + 0.5))
    edges = [np.unique(np.quantile(v, np.arange(1, BINS) / BINS)) if len(v) else np.zeros(0) for v in values.reshape(-1, n_measures).T]
    bins = bins_of(values.reshape(-1, n_measures), edges)
    tables = [np.zeros(BINS) for _ in edges]
    total = np.full(len(good), base)

    def derivatives(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(cells, chance - good, size), np.bincount(cells, chance * (1 - chance), size)

    for _ in range(CYCLES if 0 < good.sum() < len(good) else 0):
        for table, b in zip(tables, bins, strict=True):
            step = RATE * shallow_tree(*derivatives(b, BINS))
            table += step
            total += step[b]
    shape = (PAIR_BINS, PAIR_BINS)
    cells = {(i, j): _coarse(bins[i]) * PAIR_BINS + _coarse(bins[j]) for i, j in combinations(range(n_measures), 2)}

    def cut(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        return crossed_cut(*(d.reshape(shape) for d in derivatives(cells[pair], PAIR_BINS**2)))

    pairs = sorted(cells, key=lambda pair: -cut(pair)[0])[:PAIRS]
    pair_tables = [np.zeros(shape) for _ in pairs]
    for _ in range(CYCLES if 0 < good.sum() < len(good) else 0):
        for table, pair in zip(pair_tables, pairs, strict=True):
            step = RATE * cut(pair)[1]
            table += step
            total += step.ravel()[cells[pair]]
    return Model(base, edges, tables, pairs, pair_tables)


def learn_quality(measured: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> Model:
    """Fit the model to ``measured`` (doc_id, measures) with ``labels`` (doc_id, quality).

    Learns from about ``train_rows`` labelled documents at most, picked by a
    hash of doc_id. Labels other than 0 and 1 and rows without an id are left
    out; a document with both labels counts once for each.
    """
    labelled = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    known = measured.join(labelled, "doc_id").select("doc_id", "quality", "measures")
    share = min(1.0, train_rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).toPandas()
    picked = picked.sort_values(["doc_id", "quality"])
    values = np.stack(picked["measures"]) if len(picked) else np.zeros((0, len(MEASURES)))
    return fit(values, picked["quality"].to_numpy(float))


def quality_of(measures: Column, model: Model) -> Column:
    """Chance, from 0 to 1, that a text with these measures has label 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            values = np.stack(rows) if len(rows) else np.zeros((0, len(MEASURES)))
            yield pd.Series(1 / (1 + np.exp(-log_odds(values, model))))

    return score(measures)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of them.

    A document is held out by a checksum of its id. One without an id is
    neither held out nor learned from. Null and empty texts are scored alike.
    """
    docs = documents(spark, tables_dir)
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    measured = materialize(docs.select(
        "doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), measures_of(F.col("text")).alias("measures")
    ), "measures")
    model = learn_quality(measured.where("not held_out"), spark.read.parquet(table_path(tables_dir, "labels")))
    scored = measured.select("doc_id", "held_out", quality_of(F.col("measures"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
