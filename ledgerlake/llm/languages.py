"""Language identification by rank-order profiles.

The most frequent n-grams of a language, in order, are its profile. A document
is given the language whose profile is nearest to its own: the distance adds
up how far each of the document's n-grams is out of place, and an n-gram the
profile lacks counts as if it came after the last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.staging import documents

RANKS = 300
TRAIN_ROWS = 5_000
MOST_LANGUAGES = 1_000
UNKNOWN = "und"
CHUNK = 1 << 20
BITS = 21
NONE = 0x110000  # above every code point: fills up n-grams shorter than 3


class Profiles(NamedTuple):
    languages: list[str]
    grams: np.ndarray  # every n-gram of any profile, sorted
    ranks: np.ndarray  # (language, gram), RANKS where the profile lacks it


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(NONE)), bool, NONE)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The 1- to 3-grams of a text's letters and their counts; other characters part words.

    Letters are lower-cased. Very long texts are counted in chunks, without
    the n-grams across a chunk's edge.
    """
    found, times = [], []
    for low in range(0, len(text or ""), CHUNK):
        codes = np.frombuffer(text[low:low + CHUNK].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(_is_letter()[codes], codes, 0).astype(np.int64)
        if not codes.any():
            continue
        codes = np.concatenate(([0], codes, [0]))
        codes = codes[(codes > 0) | np.append(True, codes[:-1] > 0)]
        pairs = codes[:-1] << BITS | codes[1:]
        grams, counts = np.unique(np.concatenate((
            (NONE << BITS | NONE) << BITS | codes[codes > 0],
            NONE << 2 * BITS | pairs,
            pairs[:-1] << BITS | codes[2:],
        )), return_counts=True)
        found.append(grams)
        times.append(counts)
    if len(found) == 1:
        return found[0], times[0]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams, place = np.unique(np.concatenate(found), return_inverse=True)
    return grams, np.bincount(place, np.concatenate(times)).astype(np.int64)


def _language_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            counts = [gram_counts(t) for t in texts]
            grams, place = np.unique(np.concatenate([g for g, _ in counts]), return_inverse=True)
            n = np.bincount(place, np.concatenate([c for _, c in counts]), len(grams))
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": n.astype(np.int64)})


def learn_profiles(
    docs: DataFrame, train_rows: int = TRAIN_ROWS, ranks: int = RANKS, most_languages: int = MOST_LANGUAGES
) -> Profiles:
    """Profiles of the languages in ``docs`` (doc_id, text, lang).

    Learns from about ``train_rows`` documents of each language, picked by a
    hash of doc_id, and at most ``most_languages`` languages, the most frequent.
    """
    labelled = docs.where("lang is not null and text is not null")
    sizes = dict(labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages).collect())
    if not sizes:
        return Profiles([], np.zeros(0, np.int64), np.zeros((0, 0), np.int64))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, train_rows / n))])
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    counts = picked.select("lang", "text").mapInPandas(_language_counts, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (
        counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < ranks).toPandas()
    )
    grams, languages = np.unique(top["gram"]), sorted(set(top["lang"]))
    table = np.full((len(languages), len(grams)), ranks, np.int64)
    at = top["lang"].map({lang: i for i, lang in enumerate(languages)})
    table[at.to_numpy(int), np.searchsorted(grams, top["gram"])] = top["rank"]
    return Profiles(languages, grams, table)


def nearest_language(text: str | None, profiles: Profiles, ranks: int = RANKS) -> tuple[str, float]:
    """The language with the least out-of-place distance, and 1 less that distance's share of the largest."""
    grams, counts = gram_counts(text)
    if not len(grams) or not profiles.languages:
        return UNKNOWN, 0.0
    grams = grams[np.argsort(-counts, kind="stable")[:ranks]]
    at = np.minimum(np.searchsorted(profiles.grams, grams), len(profiles.grams) - 1)
    known = profiles.grams[at] == grams
    theirs = profiles.ranks[:, at[known]]
    apart = np.where(theirs < ranks, np.abs(theirs - np.flatnonzero(known)), ranks).sum(axis=1)
    apart = apart + ranks * (len(grams) - known.sum())
    best = int(np.argmin(apart))
    return profiles.languages[best], 1 - float(apart[best]) / (ranks * len(grams))


def language_of(text: Column, profiles: Profiles) -> Column:
    """Struct (lang, score) for a text column; ``und`` and 0 if it is null or has no letter."""

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([nearest_language(t, profiles) for t in texts], columns=["lang", "score"])

    return identify.asNondeterministic()(text)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them.

    A document is held out by a checksum of its id. One without an id is
    neither held out nor learned from.
    """
    docs = documents(spark, tables_dir)
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    profiles = learn_profiles(docs.where(fold != 2))
    found = docs.select(
        "doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), language_of(F.col("text"), profiles).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
