"""Draw documents whose wording resembles a target collection's.

Runs of one to three words are hashed into buckets. A bucket that is more
frequent in the target than in the corpus has a positive gain, and a document's
weight is the sum of its runs' gains, looked up in one array. Noise drawn from
the document's id turns the highest weights into a sample: the ``k`` highest
sums of weight and noise are a draw of ``k`` documents without replacement.

The ``k``-th highest score is found without sorting the corpus. Every partition
names the median of its remaining scores; the median of these, weighted by how
many scores each partition has left, parts the scores so that at least a quarter
of them can be left out in each pass. Only the winners are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.staging import documents
from ledgerlake.operators.ids import with_positions
from ledgerlake.sources.tables import materialize, table_path

BUCKETS = 10_000
SEED = 42
PERCENT = 5
MIN_WORDS = 20
LONGEST_RUN = 3
LAST_ID = (1 << 63) - 1
REWRITE = 8  # remaining scores are stored anew when they are this many times fewer

# A-Z become a-z; digits, a-z and all bytes of other scripts make up words; the rest parts them
PLAIN = bytes(ord(chr(i).lower()) if i < 128 and chr(i).isalnum() else i if i > 127 else 32 for i in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, Latin letters in lower case; none for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()


def run_buckets(words: list[bytes], buckets: int = BUCKETS) -> np.ndarray:
    """Bucket of every run of one to three words, repeats included.

    A longer run's checksum goes on from that of the run one word shorter.
    """
    sums = list(map(crc32, words))
    found = [sums]
    spaced = [b" " + w for w in words]
    for start in range(1, LONGEST_RUN):
        sums = list(map(crc32, spaced[start:], sums))
        found.append(sums)
    return np.concatenate([np.array(s, np.int64) for s in found]) % buckets


def _count_runs(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for batch in batches:
        for text in batch.column(0):
            total += np.bincount(run_buckets(words_of(text.as_py()), buckets), minlength=buckets)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])


def run_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    each = docs.select("text").mapInArrow(partial(_count_runs, buckets=buckets), "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for bucket, n in each.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the corpus."""
    buckets = len(corpus)
    s_all, t_all = (float(c.sum() + buckets) for c in (corpus, target))
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(corpus, target, strict=True)],
        np.int64,
    )


def _likeness(text: Column, gains: np.ndarray) -> Column:
    @F.pandas_udf("n_words long, n_features long, weight long")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = words_of(text)
                runs = run_buckets(words, len(gains))
                rows.append((len(words), len(runs), int(gains[runs].sum())))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return score.asNondeterministic()(text)


def draw_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of Gumbel noise that depends on the id and the seed alone; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / float(1 << 32))))


def rate(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Add n_words, n_features, weight and score to ``docs`` (doc_id, text), by likeness to ``target`` (text).

    Columns of ``docs`` with these names are replaced. A null text has no
    words, and its weight is 0.
    """
    gains = bucket_gains(run_counts(docs, buckets), run_counts(target, buckets))
    rated = docs.withColumn("likeness", _likeness(F.col("text"), gains))
    rated = rated.withColumns({c: F.col(f"likeness.{c}") for c in ("n_words", "n_features", "weight")})
    return rated.withColumn("score", F.col("weight") + draw_noise(F.col("doc_id"), seed)).drop("likeness")


class Key(NamedTuple):
    """A place in the order of the draw: higher scores first, then smaller ids."""

    cost: int  # the score, negated
    doc_id: int


def _medians(frames: Iterator[pd.DataFrame], pivot: Key | None) -> Iterator[pd.DataFrame]:
    """How many keys of a partition come before, at and after the pivot, and each side's median."""
    keys = [f.to_numpy(np.int64) for f in frames]
    keys = np.concatenate(keys) if keys else np.zeros((0, 2), np.int64)
    cost, ids = keys.T
    side = np.ones(len(keys), int)
    if pivot is not None:
        same = cost == pivot.cost
        side = np.where(same, np.sign(ids - pivot.doc_id), np.where(cost < pivot.cost, -1, 1))
    for s in np.unique(side):
        part = keys[side == s]
        middle = part[np.lexsort((part[:, 1], part[:, 0]))[(len(part) - 1) // 2]]
        yield pd.DataFrame({"side": [int(s)], "n": [len(part)], "cost": [int(middle[0])], "doc_id": [int(middle[1])]})


def _beyond(key: Key, sign: str) -> Column:
    cost, doc_id = F.col("cost"), F.col("doc_id")
    less = (cost < key.cost) | ((cost == key.cost) & (doc_id < key.doc_id))
    more = (cost > key.cost) | ((cost == key.cost) & (doc_id > key.doc_id))
    return less if sign == "<" else more


def kth_key(keys: DataFrame, k: int) -> Key:
    """The ``k``-th key (from 1) of a stored table (cost, doc_id) without nulls, k at most its number of rows."""
    left, stored, pivot = keys, None, None
    while True:
        sides = left.mapInPandas(partial(_medians, pivot=pivot), "side int, n long, cost long, doc_id long").toPandas()
        n = sides.groupby("side")["n"].sum()
        before, at = (int(n.get(s, 0)) for s in (-1, 0))
        if pivot is not None:
            if before < k <= before + at:
                return pivot
            side = -1 if k <= before else 1
            left = left.where(_beyond(pivot, "<" if side < 0 else ">"))
            k -= 0 if side < 0 else before + at
            sides = sides[sides["side"] == side]
        remaining = int(sides["n"].sum())
        stored = stored or remaining
        if remaining * REWRITE < stored:
            left, stored = materialize(left, "scores"), remaining
        medians = sides.sort_values(["cost", "doc_id"])
        half = int(np.searchsorted(medians["n"].cumsum(), remaining / 2))
        pivot = Key(*(int(medians.iloc[half][c]) for c in ("cost", "doc_id")))


def draw(rated: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``rank`` to rated documents: 1, 2, 3 and so on by falling score for those drawn, else null.

    ``percent`` of the documents with at least ``min_words`` words are drawn,
    rounded down; ties go to the smaller doc_id, then to fewer runs and the
    lesser weight. Documents without an id come last among equal scores. A
    repeated row is a document of its own.
    """
    rated = materialize(rated.drop("rank"), "rated")
    keys = materialize(rated.where(F.col("n_words") >= min_words).select(
        (-F.col("score")).alias("cost"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id")
    ), "scores")
    k = keys.count() * percent // 100
    unranked = F.lit(None).cast("long")
    if not k:
        return rated.withColumn("rank", unranked)
    last = kth_key(keys, k)
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    wins = (F.col("n_words") >= min_words) & (
        (F.col("score") > -last.cost) | ((F.col("score") == -last.cost) & (doc_id <= last.doc_id))
    )
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_features"), F.asc("weight")]
    winners = with_positions(rated.where(wins), *order, name="rank")
    winners = winners.withColumn("rank", F.when(F.col("rank") < k, F.col("rank") + 1))
    return winners.unionByName(rated.where(~wins).withColumn("rank", unranked))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """All columns of ``docs`` with its likeness to ``target`` and its rank in the draw."""
    return draw(rate(docs, target), percent, min_words)


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is among the 5% drawn."""
    rated = rate(documents(spark, tables_dir).select("doc_id", "text"), spark.read.parquet(table_path(tables_dir, "benchmark")))
    return draw(rated.drop("text")).select("doc_id", "n_features", "weight", "score", "rank")
